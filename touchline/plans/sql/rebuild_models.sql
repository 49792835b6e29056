-- What each of the five models holds per competition.
SELECT model, competition, if(starts_with(model, 'stg'), 'view', 'table') AS materialized,
       count(*) AS row_count, max(season) AS latest_season
FROM (
    SELECT 'stg_matches' AS model, competition, season FROM raw_matches
    UNION ALL SELECT 'stg_standings', competition, season FROM raw_standings
    UNION ALL SELECT 'stg_scorers', competition, season FROM raw_scorers
    UNION ALL SELECT 'mart_standings', competition, season FROM $league_table
    UNION ALL SELECT 'mart_team_form', competition, season FROM $team_form
)
GROUP BY model, competition
