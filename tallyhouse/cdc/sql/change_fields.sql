-- with: changes
SELECT msg_id, source_table, ts, unnest(json_keys(data)) AS field, unnest(json_extract_string(data, '$.*')) AS value
FROM changes
