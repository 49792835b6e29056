-- The records of standings payloads whose keys are all filled and distinct.
SELECT * FROM $flatten_standings
WHERE competition IS NOT NULL AND season IS NOT NULL
QUALIFY count(DISTINCT team) OVER (PARTITION BY payload_id) = count(*) OVER (PARTITION BY payload_id)
