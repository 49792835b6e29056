-- The match view: kickoff reduced to its date.
SELECT match_id, competition, season, matchday AS match_day, status, home_team, away_team,
       home_score, away_score, match_date::DATE AS match_date, inserted_at
FROM raw_matches
