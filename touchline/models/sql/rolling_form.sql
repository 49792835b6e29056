-- Running points and last-five form after every game.
SELECT match_id, venue, competition, season, team,
       (row_number() OVER history)::INTEGER AS game_number,
       (sum(points_earned) OVER history)::BIGINT AS running_points,
       (sum(points_earned) OVER last_five)::BIGINT AS form_points,
       string_agg(result, ' ') OVER last_five AS form_string
FROM $numbered_games
WINDOW history AS (PARTITION BY competition, season, team ORDER BY recency DESC),
       last_five AS (PARTITION BY competition, season, team ORDER BY recency DESC ROWS 4 PRECEDING)
