-- Answered requests whose body breaks its feed's layout.
WITH match_payloads AS $decoded_matches
SELECT payload_id, entity, fault AS reason FROM $response_shapes WHERE fault IS NOT NULL
UNION
SELECT payload_id, 'matches', 'bad_date' FROM $flatten_matches WHERE match_date IS NULL
