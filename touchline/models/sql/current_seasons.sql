-- The season that each mart treats as current, per competition.
WITH tables AS (
    SELECT competition, max(season) FILTER (played > 0) AS table_season, max(season) AS newest
    FROM raw_standings GROUP BY competition
), forms AS (
    SELECT competition, max(season) FILTER (status = 'FINISHED') AS form_season, max(season) AS newest
    FROM raw_matches GROUP BY competition
)
SELECT competition, table_season, form_season, greatest(t.newest, f.newest) AS newest_season,
       table_season = form_season AS marts_agree
FROM tables t FULL JOIN forms f USING (competition)
WHERE competition IS NOT NULL
