-- The numbered games of each competition's newest season with a finished match.
SELECT * FROM $numbered_games g
WHERE season = (
    SELECT max(m.season) FROM raw_matches m WHERE m.status = 'FINISHED' AND m.competition = g.competition
)
