-- The current tables with each team's form and top scorer.
WITH leaders AS (
    SELECT competition, season, team, player_name AS top_scorer, goals AS top_scorer_goals FROM $scorer_lines
    QUALIFY row_number() OVER (PARTITION BY competition, season, team ORDER BY goals DESC, player_name) = 1
)
SELECT competition, season, league_position, team, played, points, form_points, form_string,
       top_scorer, top_scorer_goals
FROM $league_table
LEFT JOIN $team_form USING (competition, season, team)
LEFT JOIN leaders USING (competition, season, team)
