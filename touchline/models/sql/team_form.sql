-- Current-season totals and last-five form per competition and team.
SELECT competition, season, team,
       sum(points_earned)::BIGINT AS total_points,
       count(*) AS total_played,
       sum(goals_scored)::BIGINT AS total_goals_scored,
       sum(goals_conceded)::BIGINT AS total_goals_conceded,
       (sum(goals_scored) - sum(goals_conceded))::BIGINT AS season_goal_difference,
       ((200 * sum(points_earned) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS points_per_game,
       (sum(points_earned) FILTER (venue = 'HOME'))::BIGINT AS home_points,
       (sum(points_earned) FILTER (venue = 'AWAY'))::BIGINT AS away_points,
       (sum(points_earned) FILTER (recency <= 5))::BIGINT AS form_points,
       count(*) FILTER (recency <= 5 AND result = 'W') AS form_wins,
       count(*) FILTER (recency <= 5 AND result = 'D') AS form_draws,
       count(*) FILTER (recency <= 5 AND result = 'L') AS form_losses,
       (sum(goals_scored) FILTER (recency <= 5))::BIGINT AS form_goals_scored,
       (sum(goals_conceded) FILTER (recency <= 5))::BIGINT AS form_goals_conceded,
       string_agg(result, ' ' ORDER BY recency DESC) FILTER (recency <= 5) AS form_string
FROM $current_games
GROUP BY competition, season, team
ORDER BY competition, total_points DESC, team
