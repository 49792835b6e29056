-- Teams in a season or in the one before it.
WITH lines AS $standing_lines, steps AS (
    SELECT *, lag(season) OVER (PARTITION BY competition ORDER BY season) AS previous_season
    FROM (SELECT DISTINCT competition, season FROM lines)
    QUALIFY previous_season IS NOT NULL
), later AS (
    SELECT steps.*, team, points FROM steps JOIN lines USING (competition, season)
), earlier AS (
    SELECT s.*, team, points AS previous_points
    FROM steps s JOIN lines l ON l.competition = s.competition AND l.season = s.previous_season
)
SELECT competition, season, team, previous_season,
       CASE WHEN points IS NULL THEN 'left' WHEN previous_points IS NULL THEN 'joined' ELSE 'stayed' END AS movement,
       points, previous_points, points::BIGINT - previous_points AS points_change
FROM later FULL JOIN earlier USING (competition, season, previous_season, team)
