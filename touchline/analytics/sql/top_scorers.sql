-- The ten leading scorers of every season.
SELECT competition, season, player_name,
       rank() OVER (PARTITION BY competition, season ORDER BY goals DESC) AS scorer_rank, team, goals, assists,
       goals::BIGINT - penalties AS non_penalty_goals, goals::DOUBLE / nullif(goals_for, 0) AS team_goal_share
FROM $scorer_lines LEFT JOIN $standing_lines USING (competition, season, team)
QUALIFY scorer_rank <= 10
