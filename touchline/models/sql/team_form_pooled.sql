-- Team form with all competitions taken as one.
WITH pooled AS (SELECT * REPLACE ('all' AS competition) FROM raw_matches), raw_matches AS (FROM pooled)
SELECT * EXCLUDE (competition, season) FROM $team_form ORDER BY total_points DESC, team
