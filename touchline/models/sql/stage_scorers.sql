-- The scorers view.
SELECT * EXCLUDE (id) FROM $filled_scorers
