-- Polls at which a match's status, kickoff or score changed.
WITH versions AS (
    SELECT * FROM $flatten_matches
    WHERE match_id IS NOT NULL
    QUALIFY record_index = max(record_index) OVER (PARTITION BY match_id, payload_id)
)
SELECT match_id, payload_id, fetched_at, lag(status) OVER polls AS previous_status, status,
       lag(match_date) OVER polls AS previous_match_date, match_date,
       lag(home_score) OVER polls AS previous_home_score, lag(away_score) OVER polls AS previous_away_score,
       home_score, away_score
FROM versions
WINDOW polls AS (PARTITION BY match_id ORDER BY fetched_at, payload_id)
QUALIFY row_number() OVER polls > 1 AND (
    status IS DISTINCT FROM previous_status OR match_date IS DISTINCT FROM previous_match_date
    OR home_score IS DISTINCT FROM previous_home_score OR away_score IS DISTINCT FROM previous_away_score
)
