-- Raw scorers with missing counters read as zero.
SELECT id, competition, season, player_name, team, coalesce(goals, 0) AS goals,
       coalesce(assists, 0) AS assists, coalesce(penalties, 0) AS penalties, inserted_at
FROM raw_scorers
