-- Requests that were not answered with status 200.
SELECT DISTINCT payload_id, entity, competition_code, fetched_at, status_code,
       concat('API Error ', status_code, ': ', body) AS message
FROM feed_responses
WHERE status_code IS DISTINCT FROM 200
