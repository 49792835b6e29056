-- The teams whose mart rows differ once the landed responses are loaded.
WITH loaded_matches AS MATERIALIZED $sync_matches,
     loaded_standings AS MATERIALIZED $sync_standings,
builds AS (
    SELECT *, false AS is_new FROM $mart_lines
    UNION ALL
    SELECT *, true FROM (
        WITH raw_matches AS (FROM loaded_matches), raw_standings AS (SELECT 0 AS id, * FROM loaded_standings)
        SELECT * FROM $mart_lines
    )
)
SELECT model, competition, team,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change,
       max(season) FILTER (NOT is_new) AS old_season, max(season) FILTER (is_new) AS new_season,
       max(points) FILTER (NOT is_new) AS old_points, max(points) FILTER (is_new) AS new_points,
       min(place) FILTER (NOT is_new) AS old_position, min(place) FILTER (is_new) AS new_position
FROM builds
GROUP BY model, competition, team
HAVING list(line ORDER BY line) FILTER (is_new) IS DISTINCT FROM list(line ORDER BY line) FILTER (NOT is_new)
