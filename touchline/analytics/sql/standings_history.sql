-- Runs of equal snapshots of a team's line.
WITH snapshots AS (
    SELECT * EXCLUDE (payload_id, record_index) FROM $accepted_standings
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY competition, season, team, fetched_at)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY competition, season, team ORDER BY fetched_at) - row_number() OVER (
        PARTITION BY competition, season, team, "position", played, won, drawn, lost, goals_for, goals_against,
                     goal_difference, points
        ORDER BY fetched_at
    ) AS run
    FROM snapshots
), versions AS (
    SELECT * EXCLUDE (fetched_at), min(fetched_at) AS valid_from, count(*) AS snapshots FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (run, snapshots),
       lead(valid_from) OVER (PARTITION BY competition, season, team ORDER BY valid_from) AS valid_to, snapshots
FROM versions
