-- Both sides of every finished match that has two different teams and both scores.
SELECT * FROM $games WHERE status = 'FINISHED' AND team <> opponent AND margin IS NOT NULL
