-- Stored scorers not listed within 21 days of their season's latest poll.
WITH listings AS $flatten_scorers
SELECT id, competition, season, player_name, goals, last_listed_at, latest_poll_at
FROM $filled_scorers
JOIN (SELECT competition, season, max(fetched_at) AS latest_poll_at FROM listings GROUP BY ALL)
    USING (competition, season)
LEFT JOIN (SELECT competition, season, player_name, max(fetched_at) AS last_listed_at FROM listings GROUP BY ALL)
    USING (competition, season, player_name)
WHERE last_listed_at IS NULL OR last_listed_at < latest_poll_at - INTERVAL 504 HOUR
