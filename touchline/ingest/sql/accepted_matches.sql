-- The identified records of match payloads whose kickoffs are all readable.
SELECT * FROM $flatten_matches
QUALIFY bool_and(match_date IS NOT NULL) OVER (PARTITION BY payload_id) AND match_id IS NOT NULL
