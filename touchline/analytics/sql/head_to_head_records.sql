-- The record of every pair of teams, from the side of the lesser name.
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings, count(*) FILTER (result = 'W') AS a_wins,
       count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS b_wins,
       sum(goals_scored)::BIGINT AS a_goals, sum(goals_conceded)::BIGINT AS b_goals,
       last(match_id ORDER BY match_date NULLS FIRST, match_id) AS last_match_id,
       max(match_date) AS last_match_date
FROM $result_games
WHERE team < opponent
GROUP BY team, opponent
