-- The match table after appending the first record of every unseen match.
SELECT * FROM raw_matches
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, record_index, fetched_at), fetched_at AS inserted_at
FROM $accepted_matches
WHERE match_id NOT IN (SELECT match_id FROM raw_matches)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, payload_id, record_index) = 1
