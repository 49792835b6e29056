-- The source's newest record of every match, from payloads of any quality.
SELECT * FROM $flatten_matches
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, payload_id DESC, record_index DESC) = 1
