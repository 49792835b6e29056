-- However they arrive, match payloads leave the table as one load of them all would.
SELECT * FROM $appended_matches
