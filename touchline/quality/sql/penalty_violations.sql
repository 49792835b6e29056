-- Scorers with more penalties than goals.
SELECT id, competition, season, player_name, team, goals, penalties FROM $filled_scorers WHERE penalties > goals
