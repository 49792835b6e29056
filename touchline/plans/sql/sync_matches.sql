-- The match table after loading the landed responses.
WITH match_payloads AS $decoded_matches
SELECT * FROM $appended_matches
