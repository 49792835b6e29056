-- Outer bounds on each team's final place.
WITH teams AS (
    SELECT competition, team, season, points, (
        SELECT count(*) FROM raw_matches m
        WHERE m.competition = s.competition AND m.season = s.season AND s.team IN (m.home_team, m.away_team)
          AND m.status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'SUSPENDED', 'POSTPONED')
    ) AS remaining
    FROM $standing_lines s SEMI JOIN $league_table USING (competition, season)
), outlooks AS (SELECT *, points + 3 * remaining AS max_points FROM teams)
SELECT t.*, 1 + count(*) FILTER (o.points > t.max_points) AS best_position,
       count(*) FILTER (o.max_points >= t.points) AS worst_position
FROM outlooks t JOIN outlooks o USING (competition)
GROUP BY ALL
