-- Standings responses of the right shape, as payloads.
SELECT payload_id, fetched_at, unnest(json_transform(doc, '{
    "competition": {"name": "VARCHAR"}, "filters": {"season": "VARCHAR"},
    "standings": [{"table": [{"team": {"name": "VARCHAR"}, "position": "INTEGER", "playedGames": "INTEGER",
                              "won": "INTEGER", "draw": "INTEGER", "lost": "INTEGER", "goalsFor": "INTEGER",
                              "goalsAgainst": "INTEGER", "goalDifference": "INTEGER", "points": "INTEGER"}]}]}'))
FROM $response_shapes
WHERE entity = 'standings' AND fault IS NULL
