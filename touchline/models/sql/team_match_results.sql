-- Both sides of every finished match.
SELECT match_id, venue, competition, season, match_date::DATE AS match_date, matchday AS match_day, team,
       goals_scored, goals_conceded, result, points_earned
FROM $games
WHERE status = 'FINISHED'
