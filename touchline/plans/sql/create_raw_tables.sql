-- The size of every season of the three raw tables.
SELECT relation, season, count(*) AS row_count, count(DISTINCT competition) AS competitions,
       coalesce(sum(goals), 0)::BIGINT AS goals
FROM (
    SELECT 'raw_matches' AS relation, season, competition,
           coalesce(home_score, 0)::BIGINT + coalesce(away_score, 0) AS goals
    FROM raw_matches
    UNION ALL SELECT 'raw_standings', season, competition, goals_for FROM raw_standings
    UNION ALL SELECT 'raw_scorers', season, competition, goals FROM raw_scorers
)
GROUP BY relation, season
