-- What loading all payloads into empty tables stores, per competition and season.
SELECT relation, competition, season, count(*) AS row_count,
       min(fetched_at) AS first_inserted_at, max(fetched_at) AS last_inserted_at
FROM (
    SELECT 'raw_matches' AS relation, competition, season, fetched_at FROM $accepted_matches
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, payload_id, record_index) = 1
    UNION ALL
    SELECT 'raw_standings', competition, season, max(fetched_at) FROM $accepted_standings
    GROUP BY competition, season, team
    UNION ALL
    SELECT 'raw_scorers', competition, season, max(fetched_at) FROM $accepted_scorers
    GROUP BY competition, season, player_name
)
GROUP BY relation, competition, season
