-- Runs of a feed's responses that are at most ten minutes apart.
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 10 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM feed_responses)
    WINDOW in_order AS (PARTITION BY competition_code, entity ORDER BY fetched_at, payload_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY competition_code, entity ORDER BY fetched_at) AS run
    FROM marked
)
SELECT competition_code, entity, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
       last(status_code IS NOT DISTINCT FROM 200 ORDER BY fetched_at, payload_id) AS succeeded
FROM numbered
GROUP BY competition_code, entity, run
