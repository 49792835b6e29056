-- Each answered request with its document and its gravest fault other than an unreadable date.
WITH documents AS (
    SELECT *, json_extract(doc, if(entity = 'standings', '$.standings[0].table', '$.' || entity)) AS records
    FROM (
        SELECT DISTINCT payload_id, entity, fetched_at, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
        FROM feed_responses
        WHERE status_code = 200 AND entity IN ('matches', 'standings', 'scorers')
    )
), layout(entity, kind, paths) AS (
    VALUES ('matches', 'long', ['id']),
           ('matches', 'int', ['matchday', 'score.fullTime.home', 'score.fullTime.away']),
           ('matches', 'text', ['status', 'utcDate', 'homeTeam.name', 'awayTeam.name']),
           ('standings', 'text', ['team.name']),
           ('standings', 'int', ['position', 'playedGames', 'won', 'draw', 'lost', 'goalsFor', 'goalsAgainst',
                                 'goalDifference', 'points']),
           ('scorers', 'text', ['player.name', 'team.name']),
           ('scorers', 'int', ['goals', 'assists', 'penalties'])
), cells AS (
    SELECT payload_id, kind, path, json_extract(record, '$.' || path) AS cell
    FROM (SELECT payload_id, entity, unnest(json_extract(records, '$[*]')) AS record FROM documents)
    JOIN (SELECT entity, kind, unnest(paths) AS path FROM layout) USING (entity)
    UNION ALL SELECT payload_id, 'text', 'name', json_extract(doc, '$.competition.name') FROM documents
    UNION ALL SELECT payload_id, 'season', 'season', json_extract(doc, '$.filters.season') FROM documents
), faults AS (
    SELECT payload_id,
           bool_or(cell IS NULL AND path NOT IN ('assists', 'penalties')) AS missing,
           bool_or(CASE
               WHEN cell IS NULL OR json_type(cell) = 'NULL' THEN false
               WHEN json_type(cell) = 'VARCHAR' THEN kind NOT IN ('text', 'season')
               WHEN json_type(cell) NOT IN ('BIGINT', 'UBIGINT') OR kind = 'text' THEN true
               WHEN kind = 'int' THEN try_cast(cell AS INTEGER) IS NULL
               ELSE try_cast(cell AS BIGINT) IS NULL
           END) AS mistyped
    FROM cells GROUP BY payload_id
)
SELECT documents.*, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN missing THEN 'missing_key'
    WHEN entity = 'standings' AND json_extract(doc, '$.standings')::VARCHAR = '[]' THEN 'no_group'
    WHEN json_type(records) IS DISTINCT FROM 'ARRAY' THEN 'missing_key'
    WHEN mistyped THEN 'bad_type'
END AS fault
FROM documents JOIN faults USING (payload_id)
