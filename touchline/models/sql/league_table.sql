-- Each competition's current table. Rates are rounded in whole numbers, halves away from zero.
SELECT competition, season,
       rank() OVER (PARTITION BY competition ORDER BY points DESC, goal_difference DESC) AS league_position,
       team, played, won, drawn, lost, goals_for, goals_against, goal_difference, points,
       (sign(points) * sign(n) * ((200 * abs(points::BIGINT) + abs(n)) // (2 * abs(n))))::DOUBLE / 100
           AS points_per_game,
       (sign(won) * sign(n) * ((2000 * abs(won::BIGINT) + abs(n)) // (2 * abs(n))))::DOUBLE / 10
           AS win_percentage,
       (sign(goals_for) * sign(n) * ((200 * abs(goals_for::BIGINT) + abs(n)) // (2 * abs(n))))::DOUBLE / 100
           AS goals_per_game
FROM (SELECT *, nullif(played, 0)::BIGINT AS n FROM $filled_standings) s
WHERE season = (SELECT max(r.season) FROM raw_standings r WHERE r.played > 0 AND r.competition = s.competition)
ORDER BY competition, league_position, team
