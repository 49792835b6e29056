-- How widespread each unknown status is.
SELECT status, count(*) AS row_count, count(DISTINCT competition) AS competitions
FROM $matches_of_unknown_status
GROUP BY status
