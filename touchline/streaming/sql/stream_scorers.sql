-- However they arrive, scorer payloads leave the table as one load of them all would.
SELECT * FROM $upserted_scorers
