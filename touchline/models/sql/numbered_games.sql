-- Each team's finished games of a season, numbered from the newest.
SELECT *, row_number() OVER (
    PARTITION BY competition, season, team ORDER BY match_date DESC NULLS FIRST, match_id DESC, venue
) AS recency
FROM $team_match_results
WHERE competition IS NOT NULL AND season IS NOT NULL AND team IS NOT NULL
