-- What the warehouse holds per competition once the responses of one code are loaded and the marts rebuilt.
WITH chosen AS MATERIALIZED (FROM feed_responses WHERE competition_code = 'VOAC')
SELECT * FROM (
    WITH feed_responses AS (FROM chosen),
         loaded_matches AS MATERIALIZED $sync_matches,
         loaded_standings AS MATERIALIZED $sync_standings,
         loaded_scorers AS MATERIALIZED $sync_scorers,
         named AS MATERIALIZED (SELECT competition FROM $accepted_responses)
    SELECT relation, competition, coalesce(competition IN (FROM named), false) AS refreshed, count(*) AS row_count,
           coalesce(sum(goals), 0)::BIGINT AS goals, max(inserted_at) AS last_inserted_at
    FROM (
        WITH raw_matches AS (FROM loaded_matches), raw_standings AS (SELECT 0 AS id, * FROM loaded_standings)
        SELECT 'raw_matches' AS relation, competition,
               coalesce(home_score, 0)::BIGINT + coalesce(away_score, 0) AS goals, inserted_at
        FROM raw_matches
        UNION ALL SELECT 'raw_standings', competition, goals_for, inserted_at FROM raw_standings
        UNION ALL SELECT 'raw_scorers', competition, goals, inserted_at FROM loaded_scorers
        UNION ALL SELECT 'mart_standings', competition, goals_for, NULL FROM $league_table
        UNION ALL SELECT 'mart_team_form', competition, total_goals_scored, NULL FROM $team_form
    )
    GROUP BY relation, competition
)
