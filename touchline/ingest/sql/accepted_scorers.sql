-- The records of scorer payloads whose keys are all filled and distinct.
SELECT * FROM $flatten_scorers
WHERE competition IS NOT NULL AND season IS NOT NULL
QUALIFY count(DISTINCT player_name) OVER (PARTITION BY payload_id) = count(*) OVER (PARTITION BY payload_id)
