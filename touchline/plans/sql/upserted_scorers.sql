-- The scorers table after the newest record of every key has replaced its stored rows.
WITH newest AS (
    SELECT * EXCLUDE (payload_id, record_index, fetched_at), fetched_at AS inserted_at
    FROM $accepted_scorers
    QUALIFY row_number() OVER (
        PARTITION BY competition, season, player_name ORDER BY fetched_at DESC, payload_id DESC
    ) = 1
)
SELECT * EXCLUDE (id) FROM raw_scorers ANTI JOIN newest USING (competition, season, player_name)
UNION ALL BY NAME
SELECT * FROM newest
