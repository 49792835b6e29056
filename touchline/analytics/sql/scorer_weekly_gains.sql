-- Each player's last totals of a week and their change.
WITH weeks AS (
    SELECT competition, season, player_name, date_trunc('week', fetched_at)::DATE AS week_start, team,
           coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists
    FROM $accepted_scorers
    QUALIFY row_number() OVER (
        PARTITION BY competition, season, player_name, week_start ORDER BY fetched_at DESC, payload_id DESC
    ) = 1
)
SELECT *, goals::BIGINT - lag(goals) OVER listed AS goals_gained,
       assists::BIGINT - lag(assists) OVER listed AS assists_gained,
       ((week_start - lag(week_start) OVER listed) // 7)::INTEGER AS weeks_since
FROM weeks
WINDOW listed AS (PARTITION BY competition, season, player_name ORDER BY week_start)
