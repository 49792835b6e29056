-- The run log of loading the landed responses one date at a time.
WITH match_payloads AS $decoded_matches,
     standing_payloads AS $decoded_standings,
     scorer_payloads AS $decoded_scorers,
loaded AS (
    SELECT 'matches' AS entity, [match_id::VARCHAR] AS row_key, payload_id, fetched_at FROM $accepted_matches
    UNION ALL SELECT 'standings', [competition, season, team], payload_id, fetched_at FROM $accepted_standings
    UNION ALL SELECT 'scorers', [competition, season, player_name], payload_id, fetched_at FROM $accepted_scorers
), history AS (
    SELECT 'matches' AS entity, [match_id::VARCHAR] AS row_key FROM raw_matches
    UNION ALL SELECT 'standings', [competition, season, team] FROM raw_standings
    UNION ALL SELECT 'scorers', [competition, season, player_name] FROM raw_scorers
), row_keys AS (
    SELECT entity, loaded_on, stored_rows
    FROM (SELECT entity, row_key, min(fetched_at)::DATE AS loaded_on FROM loaded GROUP BY ALL)
    FULL JOIN (SELECT entity, row_key, count(*) AS stored_rows FROM history GROUP BY ALL) USING (entity, row_key)
), accepted AS (
    SELECT payload_id FROM loaded
    UNION SELECT payload_id FROM $scan_landed_files
    WHERE entity = 'matches' OR (records = 0 AND competition IS NOT NULL AND season IS NOT NULL)
), tasks AS (
    SELECT fetched_at::DATE AS run_date, entity, count(DISTINCT payload_id) AS responses,
           count(DISTINCT payload_id) FILTER (payload_id NOT IN (FROM accepted)) AS rejected
    FROM feed_responses
    WHERE entity IN ('matches', 'standings', 'scorers')
    GROUP BY 1, 2
)
SELECT tasks.*, coalesce(sum(if(loaded_on <= run_date, 1, stored_rows)), 0)::BIGINT AS table_rows
FROM tasks LEFT JOIN row_keys USING (entity)
GROUP BY ALL
