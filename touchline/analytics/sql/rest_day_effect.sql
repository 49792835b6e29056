-- Outcomes by both sides' days of rest.
WITH rests AS (
    SELECT *, match_date::DATE - lag(match_date::DATE) OVER (PARTITION BY team ORDER BY match_date, match_id) AS rest
    FROM $result_games
    WHERE match_date IS NOT NULL
), sides AS (
    SELECT *, CASE WHEN rest >= 9 THEN '9+' WHEN rest >= 6 THEN '6-8' WHEN rest >= 3 THEN '3-5'
                   WHEN rest >= 0 THEN '0-2' ELSE 'none' END AS band
    FROM rests
)
SELECT h.season, h.band AS home_rest, a.band AS away_rest, count(*) AS matches,
       count(*) FILTER (h.result = 'W') AS home_wins, count(*) FILTER (h.result = 'D') AS draws,
       count(*) FILTER (h.result = 'L') AS away_wins
FROM sides h JOIN sides a USING (match_id)
WHERE h.venue = 'HOME' AND a.venue = 'AWAY'
GROUP BY 1, 2, 3
