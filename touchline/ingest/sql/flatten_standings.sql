-- One row per line of each document's first standings group.
SELECT payload_id, (n - 1)::INTEGER AS record_index, fetched_at, competition, season, r.team.name AS team,
       r."position" AS "position", r.playedGames AS played, r.won AS won, r.draw AS drawn, r.lost AS lost,
       r.goalsFor AS goals_for, r.goalsAgainst AS goals_against, r.goalDifference AS goal_difference,
       r.points AS points
FROM (
    SELECT payload_id, fetched_at, p.competition.name AS competition, p.filters.season AS season,
           unnest(standings[1]."table") AS r, generate_subscripts(standings[1]."table", 1) AS n
    FROM (SELECT DISTINCT ON (payload_id) * FROM standing_payloads) p
)
