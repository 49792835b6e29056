-- Reported table lines beside those recomputed from results.
WITH reported AS (
    SELECT competition, season, team, played::BIGINT AS reported_played, points::BIGINT AS reported_points,
           goal_difference::BIGINT AS reported_goal_difference
    FROM $standing_lines
), computed AS (
    SELECT competition, season, team, count(*) AS computed_played,
           sum(points_earned)::BIGINT AS computed_points, sum(margin)::BIGINT AS computed_goal_difference
    FROM $games
    WHERE status IN ('FINISHED', 'AWARDED') AND margin IS NOT NULL AND team <> opponent
      AND competition IS NOT NULL AND season IS NOT NULL
    GROUP BY competition, season, team
)
SELECT *, CASE
    WHEN reported_played IS NULL THEN 'no_standing'
    WHEN computed_played IS NULL THEN 'no_results'
    WHEN reported_played < computed_played THEN 'table_behind'
    WHEN reported_played > computed_played THEN 'results_behind'
    WHEN reported_points = computed_points AND reported_goal_difference = computed_goal_difference THEN 'agrees'
    ELSE 'differs'
END AS verdict
FROM reported FULL JOIN computed USING (competition, season, team)
