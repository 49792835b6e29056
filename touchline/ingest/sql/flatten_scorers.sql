-- One row per listed player.
SELECT payload_id, (n - 1)::INTEGER AS record_index, fetched_at, competition, season,
       r.player.name AS player_name, r.team.name AS team, r.goals AS goals, r.assists AS assists,
       r.penalties AS penalties
FROM (
    SELECT payload_id, fetched_at, p.competition.name AS competition, p.filters.season AS season,
           unnest(scorers) AS r, generate_subscripts(scorers, 1) AS n
    FROM (SELECT DISTINCT ON (payload_id) * FROM scorer_payloads) p
)
