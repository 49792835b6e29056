-- League pairings that one team hosts more often than the other.
SELECT competition, season, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       count(*) FILTER (home_team < away_team) AS a_home, count(*) FILTER (home_team > away_team) AS b_home
FROM raw_matches SEMI JOIN raw_standings USING (competition, season)
WHERE home_team <> away_team
GROUP BY 1, 2, 3, 4
HAVING a_home <> b_home
