-- Matches that break a row rule.
SELECT match_id, check_name, competition, season, home_team, away_team, home_score, away_score
FROM (
    SELECT *, 'not_null_home_team' AS check_name FROM raw_matches WHERE home_team IS NULL
    UNION ALL SELECT *, 'not_null_away_team' FROM raw_matches WHERE away_team IS NULL
    UNION ALL SELECT *, 'finished_scores' FROM raw_matches
              WHERE status = 'FINISHED' AND (home_score IS NULL OR away_score IS NULL)
    UNION ALL SELECT *, 'distinct_opponents' FROM raw_matches WHERE home_team = away_team
)
