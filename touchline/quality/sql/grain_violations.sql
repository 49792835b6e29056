-- Keys stored more than once.
SELECT relation, competition, season, key_name, count(*) AS row_count
FROM (
    SELECT 'stg_standings' AS relation, competition, season, team AS key_name FROM raw_standings
    UNION ALL SELECT 'stg_scorers', competition, season, player_name FROM raw_scorers
)
GROUP BY ALL
HAVING count(*) > 1
