-- Season tables ranked as usual and with ties settled by mutual games.
WITH games AS (FROM $result_games WHERE competition IS NOT NULL AND season IS NOT NULL), totals AS (
    SELECT competition, season, team, sum(points_earned)::BIGINT AS points FROM games GROUP BY ALL
), lines AS (
    SELECT competition, season, team, points, sum(margin)::BIGINT AS goal_difference,
           sum(if(points = opponent_points, points_earned, 0))::BIGINT AS mutual_points
    FROM games
    JOIN totals USING (competition, season, team)
    JOIN totals AS others(competition, season, opponent, opponent_points) USING (competition, season, opponent)
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY competition, season ORDER BY points DESC, goal_difference DESC) AS league_position,
       rank() OVER (PARTITION BY competition, season ORDER BY points DESC, mutual_points DESC, goal_difference DESC)
           AS head_to_head_position
FROM lines
