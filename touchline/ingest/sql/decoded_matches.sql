-- Match responses of the right shape, as payloads.
SELECT payload_id, fetched_at, unnest(json_transform(doc, '{
    "competition": {"name": "VARCHAR"}, "filters": {"season": "VARCHAR"},
    "matches": [{"id": "BIGINT", "matchday": "INTEGER", "status": "VARCHAR", "utcDate": "VARCHAR",
                 "homeTeam": {"name": "VARCHAR"}, "awayTeam": {"name": "VARCHAR"},
                 "score": {"fullTime": {"home": "INTEGER", "away": "INTEGER"}}}]}'))
FROM $response_shapes
WHERE entity = 'matches' AND fault IS NULL
