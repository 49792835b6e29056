-- Form and meetings before every unplayed fixture.
WITH sides AS (
    SELECT f.match_id, f.venue,
           right(string_agg(r.result, ' ' ORDER BY r.match_date, r.match_id), 9) AS form,
           count(*) FILTER (r.opponent = f.opponent) AS meetings,
           count(*) FILTER (r.opponent = f.opponent AND r.result = 'W') AS wins
    FROM $games f LEFT JOIN $result_games r ON r.team = f.team AND r.match_date < f.match_date
    WHERE f.status IN ('SCHEDULED', 'TIMED') AND f.team <> f.opponent AND f.match_date IS NOT NULL
    GROUP BY f.match_id, f.venue
)
SELECT match_id, h.form AS home_form, a.form AS away_form, h.meetings, h.wins AS home_team_wins,
       h.meetings - h.wins - a.wins AS draws, a.wins AS away_team_wins
FROM sides h JOIN sides a USING (match_id)
WHERE h.venue = 'HOME' AND a.venue = 'AWAY'
