-- Teams in a table and a scorer list that were fetched within 24 hours of each other.
WITH lines AS (
    SELECT payload_id, fetched_at, competition, season, team, max(coalesce(goals_for, 0))::BIGINT AS goals_for
    FROM $flatten_standings GROUP BY ALL
), lists AS (
    SELECT payload_id, fetched_at, competition, season, team, sum(coalesce(goals, 0))::BIGINT AS scorer_goals
    FROM $flatten_scorers GROUP BY ALL
)
SELECT t.payload_id AS standings_payload_id, s.payload_id AS scorers_payload_id, team, competition, season,
       goals_for, scorer_goals, scorer_goals > goals_for AS exceeds
FROM lines t JOIN lists s USING (competition, season, team)
WHERE s.fetched_at BETWEEN t.fetched_at - INTERVAL 24 HOUR AND t.fetched_at + INTERVAL 24 HOUR
