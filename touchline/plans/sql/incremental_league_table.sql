-- The league table over the upserted standings, marked where a snapshot mentions the competition.
WITH upserted AS $upserted_standings
SELECT *, competition IN (SELECT competition FROM $accepted_standings) AS refreshed
FROM (WITH raw_standings AS (SELECT 0 AS id, * FROM upserted) SELECT * FROM $league_table)
