-- Which competitions pass their staging checks, and how many mart rows they publish.
WITH items AS (
    SELECT 'mart_standings' AS model, competition, 'source' AS kind FROM raw_standings
    UNION ALL SELECT 'mart_standings', competition, 'violation' FROM raw_standings WHERE team IS NULL
    UNION ALL SELECT 'mart_standings', competition, 'violation' FROM $standings_rule_violations
    UNION ALL SELECT 'mart_standings', competition, 'violation' FROM $grain_violations
              WHERE relation = 'stg_standings'
    UNION ALL SELECT 'mart_standings', competition, 'row' FROM $league_table
    UNION ALL SELECT 'mart_team_form', competition, 'source' FROM raw_matches
    UNION ALL SELECT 'mart_team_form', competition, 'violation' FROM $match_rule_violations
    UNION ALL SELECT 'mart_team_form', competition, 'violation' FROM $matches_of_unknown_status
              GROUP BY competition, status
    UNION ALL SELECT 'mart_team_form', competition, 'row' FROM $team_form
)
SELECT model, competition, count(*) FILTER (kind = 'violation') AS violations,
       if(violations = 0, 'published', 'skipped') AS outcome,
       if(violations = 0, count(*) FILTER (kind = 'row'), 0) AS rows_published
FROM items
WHERE competition IS NOT NULL
GROUP BY model, competition
