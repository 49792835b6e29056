-- Keys inserted and overwritten per standings and scorers document.
WITH payloads AS (
    SELECT 'standings' AS entity, payload_id, coalesce(len(standings[1]."table"), 0) AS extracted
    FROM standing_payloads
    UNION SELECT 'scorers', payload_id, coalesce(len(scorers), 0) FROM scorer_payloads
), sightings AS (
    SELECT 'standings' AS entity, competition, season, team AS name, fetched_at, payload_id FROM $accepted_standings
    UNION ALL SELECT 'scorers', competition, season, player_name, fetched_at, payload_id FROM $accepted_scorers
    UNION ALL SELECT 'standings', competition, season, team, NULL, NULL FROM raw_standings
    UNION ALL SELECT 'scorers', competition, season, player_name, NULL, NULL FROM raw_scorers
), numbered AS (
    SELECT entity, payload_id, row_number() OVER (
        PARTITION BY entity, competition, season, name ORDER BY fetched_at NULLS FIRST, payload_id
    ) AS n
    FROM sightings
)
SELECT entity, payload_id,
       CASE WHEN extracted = 0 THEN 'empty' WHEN count(n) = 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
       extracted, count(*) FILTER (n = 1) AS inserted, count(*) FILTER (n > 1) AS overwritten
FROM payloads LEFT JOIN numbered USING (entity, payload_id)
GROUP BY entity, payload_id, extracted
