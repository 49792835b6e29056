-- The five newest games behind each team's current form.
SELECT competition, team, recency::INTEGER AS match_recency, season, match_id, match_date, venue,
       goals_scored, goals_conceded, result
FROM $current_games
WHERE recency <= 5
