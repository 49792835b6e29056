-- Each player's totals and best season.
SELECT player_name, count(DISTINCT season) AS seasons, count(DISTINCT competition) AS competitions,
       count(DISTINCT team) AS teams, sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
       sum(penalties)::BIGINT AS penalties, min(season) AS first_season, max(season) AS last_season,
       last(season ORDER BY season_goals, season) AS best_season, max(season_goals)::BIGINT AS best_season_goals
FROM (SELECT *, sum(goals) OVER (PARTITION BY player_name, season) AS season_goals FROM $scorer_lines)
GROUP BY player_name
