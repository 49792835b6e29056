-- What each well-formed document holds.
SELECT payload_id, entity, json_extract_string(doc, '$.competition.name') AS competition,
       json_extract_string(doc, '$.filters.season') AS season, json_array_length(records)::BIGINT AS records
FROM $response_shapes ANTI JOIN $payload_violations USING (payload_id)
