-- Records extracted, inserted and skipped per match document.
WITH firsts AS (
    SELECT * FROM $accepted_matches
    WHERE match_id NOT IN (SELECT match_id FROM raw_matches)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, payload_id, record_index) = 1
), counts AS (
    SELECT DISTINCT payload_id,
           payload_id IN (SELECT payload_id FROM $flatten_matches WHERE match_date IS NULL) AS rejected,
           coalesce(len(matches), 0) AS extracted,
           (SELECT count(*) FROM firsts f WHERE f.payload_id = p.payload_id) AS inserted
    FROM match_payloads p
)
SELECT *, if(rejected, 0, extracted - inserted) AS skipped FROM counts
