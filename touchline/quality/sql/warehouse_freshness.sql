-- Each competition's last load per raw table, against the newest load of all.
WITH loads AS (
    SELECT *, max(inserted_at) OVER () AS newest_load
    FROM (
        SELECT 'raw_matches' AS relation, competition, inserted_at, status, match_date FROM raw_matches
        UNION ALL SELECT 'raw_standings', competition, inserted_at, NULL, NULL FROM raw_standings
        UNION ALL SELECT 'raw_scorers', competition, inserted_at, NULL, NULL FROM raw_scorers
    )
)
SELECT relation, competition, count(*) AS row_count,
       count(*) FILTER (
           match_date < newest_load
           AND status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'SUSPENDED', 'POSTPONED')
       ) AS overdue_fixtures,
       max(inserted_at) AS last_loaded_at,
       (max(newest_load)::DATE - max(inserted_at)::DATE)::INTEGER AS days_behind
FROM loads
GROUP BY relation, competition
