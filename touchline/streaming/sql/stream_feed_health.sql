-- Requests, failures and bytes per feed and hour.
SELECT entity, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status_code = 429) AS rate_limited, count(*) FILTER (status_code IS NULL) AS timeouts,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM feed_responses)
GROUP BY 1, 2
