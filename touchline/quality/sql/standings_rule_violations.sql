-- Standings lines whose counters do not add up.
WITH lines AS $filled_standings
SELECT id, check_name, competition, season, team, stored_value, expected_value
FROM (
    SELECT *, 'games_add_up' AS check_name, played::BIGINT AS stored_value,
           won::BIGINT + drawn + lost AS expected_value
    FROM lines
    UNION ALL SELECT *, 'points_formula', points, 3 * won::BIGINT + drawn FROM lines
    UNION ALL SELECT *, 'goal_difference', goal_difference, goals_for::BIGINT - goals_against FROM lines
)
WHERE stored_value <> expected_value
