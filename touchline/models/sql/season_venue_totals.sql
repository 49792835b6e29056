-- Games, points and goals per team and season, split by venue.
SELECT competition, season, team, count(*) AS total_played, sum(points_earned)::BIGINT AS total_points,
       sum(goals_scored)::BIGINT AS total_goals_scored, sum(goals_conceded)::BIGINT AS total_goals_conceded,
       count(*) FILTER (venue = 'HOME') AS home_played,
       (sum(points_earned) FILTER (venue = 'HOME'))::BIGINT AS home_points,
       count(*) FILTER (venue = 'AWAY') AS away_played,
       (sum(points_earned) FILTER (venue = 'AWAY'))::BIGINT AS away_points
FROM $numbered_games
GROUP BY competition, season, team
