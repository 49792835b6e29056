-- The checks over the tables as the three loads leave them.
WITH loaded_matches AS MATERIALIZED $sync_matches,
     loaded_standings AS MATERIALIZED $sync_standings,
     loaded_scorers AS MATERIALIZED $sync_scorers
SELECT * FROM (
    WITH raw_matches AS (FROM loaded_matches),
         raw_standings AS (SELECT 0 AS id, * FROM loaded_standings),
         raw_scorers AS (SELECT 0 AS id, * FROM loaded_scorers)
    SELECT * FROM $quality_report
)
