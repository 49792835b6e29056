-- Matches that repeat the fixture of a lesser id.
SELECT m.match_id, min(o.match_id) AS original_match_id, competition, season, home_team, away_team, m.status,
       coalesce(bool_or(m.status = 'FINISHED' AND o.status = 'FINISHED'), false) AS counted_twice
FROM raw_matches m JOIN raw_matches o USING (competition, season, home_team, away_team)
WHERE home_team <> away_team AND o.match_id < m.match_id
  AND (m.matchday = o.matchday
       OR (m.matchday IS NULL AND o.matchday IS NULL AND m.match_date::DATE = o.match_date::DATE))
GROUP BY ALL
