-- Every match of any status once per side.
SELECT *,
       CASE WHEN goals_scored > goals_conceded THEN 'W' WHEN goals_scored = goals_conceded THEN 'D' ELSE 'L' END
           AS result,
       CASE WHEN goals_scored > goals_conceded THEN 3 WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END
           AS points_earned,
       goals_scored::BIGINT - goals_conceded AS margin
FROM (
    SELECT *, 'HOME' AS venue, home_team AS team, away_team AS opponent,
           home_score AS goals_scored, away_score AS goals_conceded
    FROM raw_matches
    UNION ALL
    SELECT *, 'AWAY', away_team, home_team, away_score, home_score FROM raw_matches
)
