-- The teams that each team reaches through chains of fixtures.
WITH RECURSIVE links AS (
    SELECT DISTINCT team, opponent FROM $games WHERE team IS NOT NULL
), reach(team, reached) AS (
    SELECT team, team FROM links
    UNION
    SELECT reach.team, opponent FROM reach JOIN links ON links.team = reached WHERE opponent IS NOT NULL
)
SELECT team, min(reached) AS network, count(*) AS network_size FROM reach GROUP BY team
