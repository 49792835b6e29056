-- Null and repeated record keys inside each document.
SELECT entity, payload_id, record_key, if(record_key IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM (
    SELECT 'matches' AS entity, payload_id, match_id::VARCHAR AS record_key FROM $flatten_matches
    UNION ALL SELECT 'standings', payload_id, team FROM $flatten_standings
    UNION ALL SELECT 'scorers', payload_id, player_name FROM $flatten_scorers
)
GROUP BY entity, payload_id, record_key
HAVING record_key IS NULL OR count(*) > 1
