-- Every snapshot row beside the row with the greatest id of its key.
WITH lines AS (
    SELECT 'raw_standings' AS relation, id, competition, season, team AS key_name,
           json_array("position", played, won, drawn, lost, goals_for, goals_against, goal_difference, points) AS line
    FROM raw_standings
    UNION ALL
    SELECT 'raw_scorers', id, competition, season, player_name, json_array(team, goals, assists, penalties)
    FROM raw_scorers
)
SELECT * EXCLUDE (line), if(id = max(id) OVER one_key, 'kept', 'archived') AS action, max(id) OVER one_key AS kept_id,
       line::VARCHAR != arg_max(line::VARCHAR, id) OVER one_key AS conflicting
FROM lines
WINDOW one_key AS (PARTITION BY relation, competition, season, key_name)
