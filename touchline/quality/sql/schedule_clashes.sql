-- Days on which a team has several matches.
SELECT team, match_date::DATE AS day, count(*) AS matches, min(match_id) AS first_match_id,
       max(match_id) AS last_match_id, min(match_date) AS earliest_kickoff, max(match_date) AS latest_kickoff
FROM $games
WHERE team <> opponent AND match_date IS NOT NULL
  AND (status IS NULL OR status NOT IN ('POSTPONED', 'CANCELLED', 'AWARDED'))
GROUP BY 1, 2
HAVING count(*) > 1
