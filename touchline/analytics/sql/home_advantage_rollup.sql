-- Home advantage at four levels.
SELECT ['competition_season', 'competition', 'season', 'all'][grouping(competition, season) + 1] AS level,
       competition, season, count(*) AS matches, count(*) FILTER (home_score > away_score) AS home_wins,
       count(*) FILTER (home_score = away_score) AS draws, count(*) FILTER (home_score < away_score) AS away_wins,
       avg((home_score > away_score)::INTEGER) AS home_win_share,
       avg(home_score::BIGINT + away_score) AS goals_per_match,
       avg(home_score::BIGINT - away_score) AS home_goal_edge
FROM raw_matches
WHERE status = 'FINISHED' AND competition IS NOT NULL AND season IS NOT NULL
  AND home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY CUBE (competition, season)
HAVING count(*) > 0
