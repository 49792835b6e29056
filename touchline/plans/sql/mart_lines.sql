-- The rows of both marts, each whole as text beside its main figures.
SELECT 'mart_standings' AS model, competition, team, season, points::BIGINT AS points, league_position AS place,
       to_json(mart)::VARCHAR AS line
FROM $league_table mart
UNION ALL
SELECT 'mart_team_form', competition, team, season, total_points, NULL, to_json(mart)::VARCHAR FROM $team_form mart
