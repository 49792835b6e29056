-- Each side's newest table line from before kickoff.
WITH sides AS (
    SELECT match_id, venue, s."position", s.points, s.fetched_at
    FROM $games g JOIN $accepted_standings s USING (competition, season, team)
    WHERE s.fetched_at < g.match_date
    QUALIFY row_number() OVER (PARTITION BY match_id, venue ORDER BY s.fetched_at DESC, s.payload_id DESC) = 1
)
SELECT match_id, h."position" AS home_position, h.points AS home_points, h.fetched_at AS home_as_of,
       a."position" AS away_position, a.points AS away_points, a.fetched_at AS away_as_of
FROM (FROM sides WHERE venue = 'HOME') h FULL JOIN (FROM sides WHERE venue = 'AWAY') a USING (match_id)
