-- Stored matches that lack, or differ from, the source's newest result.
SELECT match_id, m.competition, m.season, m.status AS stored_status, f.home_score AS feed_home_score,
       f.away_score AS feed_away_score, f.fetched_at,
       if(m.status = 'FINISHED' AND m.home_score IS NOT NULL AND m.away_score IS NOT NULL,
          'score_changed', 'result_missing') AS problem
FROM raw_matches m JOIN $newest_match_records f USING (match_id)
WHERE f.status = 'FINISHED' AND f.home_score IS NOT NULL AND f.away_score IS NOT NULL
  AND (m.status = 'FINISHED' AND m.home_score = f.home_score AND m.away_score = f.away_score) IS NOT TRUE
