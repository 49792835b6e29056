-- Every league table after each matchday.
WITH games AS (FROM $result_games WHERE matchday IS NOT NULL), lines AS (
    SELECT competition, season, d.matchday, team, count(*) FILTER (g.matchday <= d.matchday) AS played,
           sum(if(g.matchday <= d.matchday, points_earned, 0))::BIGINT AS points,
           sum(if(g.matchday <= d.matchday, margin, 0))::BIGINT AS goal_difference
    FROM games g JOIN (SELECT DISTINCT competition, season, matchday FROM games) d USING (competition, season)
    GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER (PARTITION BY competition, season, matchday ORDER BY points DESC, goal_difference DESC)
    AS league_position
FROM lines
