-- League tables from the newest record of every match.
WITH raw_matches AS $newest_match_records
SELECT competition, season, team,
       rank() OVER (PARTITION BY competition, season ORDER BY sum(points_earned) DESC, sum(margin) DESC)
           AS league_position,
       count(*) AS played, count(*) FILTER (result = 'W') AS won, count(*) FILTER (result = 'D') AS drawn,
       count(*) FILTER (result = 'L') AS lost, sum(goals_scored)::BIGINT AS goals_for,
       sum(goals_conceded)::BIGINT AS goals_against, sum(points_earned)::BIGINT AS points
FROM $result_games
WHERE competition IS NOT NULL AND season IS NOT NULL
GROUP BY competition, season, team
