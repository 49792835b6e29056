-- Days without a successful poll, per competition and feed.
WITH period AS (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS poll_date
    FROM feed_responses
), days AS (
    SELECT competition_code, entity, poll_date,
           count(DISTINCT payload_id) FILTER (fetched_at::DATE = poll_date) AS attempts,
           max(fetched_at) FILTER (status_code = 200 AND fetched_at::DATE <= poll_date) AS last_success_at
    FROM feed_responses, period
    GROUP BY competition_code, entity, poll_date
)
SELECT *, (poll_date - last_success_at::DATE)::INTEGER AS days_stale
FROM days
WHERE last_success_at::DATE IS DISTINCT FROM poll_date
