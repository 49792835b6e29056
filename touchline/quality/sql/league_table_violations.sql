-- Current table lines with too many points per game or a repeated team.
WITH lines AS (SELECT competition, season, team, points, played, points_per_game FROM $league_table)
SELECT 'points_per_game' AS check_name, * FROM lines WHERE points_per_game > 3
UNION ALL
SELECT 'unique_team', * FROM lines QUALIFY count(*) OVER (PARTITION BY competition, team) > 1
