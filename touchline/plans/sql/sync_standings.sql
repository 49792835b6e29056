-- The standings table after loading the landed responses.
WITH standing_payloads AS $decoded_standings
SELECT * FROM $upserted_standings
