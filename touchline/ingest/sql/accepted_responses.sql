-- The landed responses that load, with or without records, and the competition that each names.
WITH standing_payloads AS $decoded_standings, scorer_payloads AS $decoded_scorers
SELECT payload_id, competition FROM $accepted_standings
UNION SELECT payload_id, competition FROM $accepted_scorers
UNION SELECT payload_id, competition FROM $scan_landed_files
WHERE entity = 'matches' OR (records = 0 AND competition IS NOT NULL AND season IS NOT NULL)
