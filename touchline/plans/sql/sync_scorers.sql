-- The scorers table after loading the landed responses.
WITH scorer_payloads AS $decoded_scorers
SELECT * FROM $upserted_scorers
