-- The match table after the newest record of every match has replaced a stored row that differs.
WITH newest AS (
    SELECT * EXCLUDE (payload_id, record_index, fetched_at), fetched_at AS inserted_at
    FROM $accepted_matches
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY fetched_at DESC, payload_id DESC, record_index DESC
    ) = 1
), changed AS (
    SELECT * EXCLUDE (inserted_at) FROM newest EXCEPT SELECT * EXCLUDE (inserted_at) FROM raw_matches
)
SELECT *, 'unchanged' AS action FROM raw_matches ANTI JOIN changed USING (match_id)
UNION ALL
SELECT *, if(match_id IN (SELECT match_id FROM raw_matches), 'updated', 'inserted')
FROM newest SEMI JOIN changed USING (match_id)
