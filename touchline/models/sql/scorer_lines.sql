-- The line stored last for each competition, season and player.
SELECT * FROM $filled_scorers
WHERE competition IS NOT NULL AND season IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY competition, season, player_name)
