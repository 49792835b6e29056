-- The standings view.
SELECT * EXCLUDE (id) FROM $filled_standings
