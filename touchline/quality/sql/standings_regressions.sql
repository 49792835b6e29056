-- Polls that give a team fewer games than the table or an earlier poll already had.
WITH stored AS (SELECT competition, season, team, max(played) AS stored_played FROM raw_standings GROUP BY ALL),
compared AS (
    SELECT *, lead(payload_id) OVER polls IS NULL AS is_last,
           greatest(stored_played, max(played) OVER (polls ROWS UNBOUNDED PRECEDING))::BIGINT - played AS shortfall
    FROM $accepted_standings LEFT JOIN stored USING (competition, season, team)
    WINDOW polls AS (PARTITION BY competition, season, team ORDER BY fetched_at, payload_id)
)
SELECT payload_id, competition, season, fetched_at, count(*) AS teams, count(*) FILTER (shortfall > 0) AS teams_behind,
       sum(shortfall)::BIGINT AS games_behind, count(*) FILTER (shortfall > 0 AND is_last) AS teams_left_stale
FROM compared
GROUP BY ALL
HAVING teams_behind > 0
