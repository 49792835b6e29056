-- Scorer responses of the right shape, as payloads.
SELECT payload_id, fetched_at, unnest(json_transform(doc, '{
    "competition": {"name": "VARCHAR"}, "filters": {"season": "VARCHAR"},
    "scorers": [{"player": {"name": "VARCHAR"}, "team": {"name": "VARCHAR"},
                 "goals": "INTEGER", "assists": "INTEGER", "penalties": "INTEGER"}]}'))
FROM $response_shapes
WHERE entity = 'scorers' AND fault IS NULL
