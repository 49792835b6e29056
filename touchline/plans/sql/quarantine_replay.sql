-- The refused responses, judged again with their newest corrections and with status 203 passing too.
WITH passed AS MATERIALIZED (SELECT payload_id FROM $accepted_responses),
newest AS (
    SELECT payload_id, correction_id, status_code AS new_status, body AS new_body FROM feed_corrections
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), replayed AS MATERIALIZED (
    SELECT DISTINCT payload_id, entity, fetched_at, correction_id, if(correction_id IS NULL, body, new_body) AS body,
           if(if(correction_id IS NULL, status_code, new_status) IN (200, 203), 200, 0) AS status_code
    FROM feed_responses LEFT JOIN newest USING (payload_id)
    WHERE entity IN ('matches', 'standings', 'scorers') AND payload_id NOT IN (FROM passed)
), answers AS MATERIALIZED (
    FROM feed_responses WHERE payload_id IN (FROM passed) UNION ALL BY NAME FROM replayed
)
SELECT * FROM (
    WITH feed_responses AS (FROM answers),
         match_payloads AS $decoded_matches,
         standing_payloads AS $decoded_standings,
         scorer_payloads AS $decoded_scorers,
    origins AS (
        SELECT first(payload_id ORDER BY payload_id NOT IN (FROM passed), fetched_at, payload_id) AS payload_id
        FROM $accepted_matches WHERE match_id NOT IN (SELECT match_id FROM raw_matches) GROUP BY match_id
        UNION ALL
        SELECT arg_max(payload_id, (fetched_at, payload_id)) FROM $accepted_standings GROUP BY competition, season, team
        UNION ALL
        SELECT arg_max(payload_id, (fetched_at, payload_id)) FROM $accepted_scorers
        GROUP BY competition, season, player_name
    )
    SELECT payload_id, entity, correction_id,
           CASE WHEN status_code != 200 THEN 'bad_status'
                WHEN payload_id IN (SELECT payload_id FROM $payload_violations) THEN 'malformed'
                WHEN payload_id IN (SELECT payload_id FROM $accepted_responses) THEN 'accepted'
                ELSE 'bad_key' END AS outcome,
           coalesce(n, 0) AS rows_loaded
    FROM replayed LEFT JOIN (SELECT payload_id, count(*) AS n FROM origins GROUP BY ALL) USING (payload_id)
)
