-- Raw standings with missing counters read as zero.
SELECT id, competition, season, team,
       coalesce("position", 0) AS "position", coalesce(played, 0) AS played, coalesce(won, 0) AS won,
       coalesce(drawn, 0) AS drawn, coalesce(lost, 0) AS lost, coalesce(goals_for, 0) AS goals_for,
       coalesce(goals_against, 0) AS goals_against, coalesce(goal_difference, 0) AS goal_difference,
       coalesce(points, 0) AS points, inserted_at
FROM raw_standings
