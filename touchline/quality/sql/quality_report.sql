-- The 23 standard checks.
WITH m AS $stage_matches, t AS $stage_standings, s AS $stage_scorers,
     league AS $league_table, form AS $team_form,
     match_rules AS $match_rule_violations, table_rules AS $standings_rule_violations,
     grain AS $grain_violations,
counts(relation, check_name, violations) AS (
    SELECT 'stg_matches', 'not_null_match_id', count(*) FROM m WHERE match_id IS NULL
    UNION ALL SELECT 'stg_matches', 'unique_match_id', count(match_id)
              FROM (SELECT match_id FROM m GROUP BY match_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_matches', 'accepted_status', count(*) FROM $unknown_statuses
    UNION ALL SELECT 'stg_matches', rule, (SELECT count(*) FROM match_rules WHERE check_name = rule)
              FROM unnest(['not_null_home_team', 'not_null_away_team', 'finished_scores', 'distinct_opponents'])
                  AS rules(rule)
    UNION ALL SELECT 'stg_standings', 'not_null_team', count(*) FROM t WHERE team IS NULL
    UNION ALL SELECT 'stg_standings', 'not_null_position', count(*) FROM t WHERE "position" IS NULL
    UNION ALL SELECT 'stg_standings', rule, (SELECT count(*) FROM table_rules WHERE check_name = rule)
              FROM unnest(['games_add_up', 'points_formula', 'goal_difference']) AS rules(rule)
    UNION ALL SELECT 'stg_standings', 'grain', count(*) FROM grain WHERE relation = 'stg_standings'
    UNION ALL SELECT 'stg_scorers', 'not_null_player_name', count(*) FROM s WHERE player_name IS NULL
    UNION ALL SELECT 'stg_scorers', 'not_null_goals', count(*) FROM s WHERE goals IS NULL
    UNION ALL SELECT 'stg_scorers', 'penalties', count(*) FROM s WHERE penalties > goals
    UNION ALL SELECT 'stg_scorers', 'grain', count(*) FROM grain WHERE relation = 'stg_scorers'
    UNION ALL SELECT 'mart_standings', 'not_null_team', count(*) FROM league WHERE team IS NULL
    UNION ALL SELECT 'mart_standings', 'not_null_league_position', count(*)
              FROM league WHERE league_position IS NULL
    UNION ALL SELECT 'mart_standings', 'unique_team', count(team)
              FROM (SELECT team FROM league GROUP BY competition, team HAVING count(*) > 1)
    UNION ALL SELECT 'mart_standings', 'points_per_game', count(*) FROM league WHERE points_per_game > 3
    UNION ALL SELECT 'mart_team_form', 'not_null_team', count(*) FROM form WHERE team IS NULL
    UNION ALL SELECT 'mart_team_form', 'unique_team', count(team)
              FROM (SELECT team FROM form GROUP BY competition, team HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed FROM counts
