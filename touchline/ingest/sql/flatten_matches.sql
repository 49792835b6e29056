-- One row per match record, with a readable kickoff in UTC.
SELECT payload_id, (n - 1)::INTEGER AS record_index, fetched_at, r.id AS match_id, competition, season,
       r.matchday AS matchday, r.status AS status, r.homeTeam.name AS home_team, r.awayTeam.name AS away_team,
       r.score.fullTime.home AS home_score, r.score.fullTime.away AS away_score,
       CASE WHEN NOT starts_with(r.utcDate, '0000') AND regexp_full_match(
           r.utcDate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
       ) THEN make_timestamp(epoch_us(try_cast(r.utcDate AS TIMESTAMPTZ))) END AS match_date
FROM (
    SELECT payload_id, fetched_at, p.competition.name AS competition, p.filters.season AS season,
           unnest(matches) AS r, generate_subscripts(matches, 1) AS n
    FROM (SELECT DISTINCT ON (payload_id) * FROM match_payloads) p
)
