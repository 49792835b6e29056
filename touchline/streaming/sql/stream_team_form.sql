-- Points and last-five form of every team in every season.
SELECT competition, season, team, count(*) AS total_played, sum(points_earned)::BIGINT AS total_points,
       (sum(points_earned) FILTER (recency <= 5))::BIGINT AS form_points,
       string_agg(result, ' ' ORDER BY recency DESC) FILTER (recency <= 5) AS form_string
FROM $numbered_games
GROUP BY competition, season, team
