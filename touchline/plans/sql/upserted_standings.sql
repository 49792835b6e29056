-- The standings table after the newest record of every key has replaced its stored rows.
WITH newest AS (
    SELECT * EXCLUDE (payload_id, record_index, fetched_at), fetched_at AS inserted_at
    FROM $accepted_standings
    QUALIFY row_number() OVER (PARTITION BY competition, season, team ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT * EXCLUDE (id) FROM raw_standings ANTI JOIN newest USING (competition, season, team)
UNION ALL BY NAME
SELECT * FROM newest
