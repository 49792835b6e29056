-- Team form over the merged matches, marked where a match entered, changed in or left the competition.
WITH merged AS $sync_match_results, changed AS (FROM merged WHERE action <> 'unchanged'),
affected AS (
    SELECT competition FROM changed
    UNION SELECT competition FROM raw_matches SEMI JOIN changed USING (match_id)
)
SELECT *, competition IN (FROM affected WHERE competition IS NOT NULL) AS refreshed
FROM (WITH raw_matches AS (SELECT * EXCLUDE (action) FROM merged) SELECT * FROM $team_form)
