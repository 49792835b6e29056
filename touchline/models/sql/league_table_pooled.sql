-- The league table with all competitions taken as one.
WITH pooled AS (SELECT * REPLACE ('all' AS competition) FROM raw_standings), raw_standings AS (FROM pooled)
SELECT * EXCLUDE (competition, season) FROM $league_table ORDER BY league_position, team
