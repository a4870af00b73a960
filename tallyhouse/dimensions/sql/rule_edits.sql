SELECT msg_id AS rule_id, arrived_at AS edited_at, source_table, sink_table,
       [name FOR name, place IN listed IF list_position(listed, name) = place] AS sink_columns,
       [name FOR name, place IN keyed IF list_position(keyed, name) = place] AS key_columns,
       coalesce(sets_rule AND sink_table IS NOT NULL AND list_has_all(listed, keyed), false) AS usable,
       msg_id = max(msg_id) OVER (PARTITION BY source_table) AS is_final
FROM (
    SELECT msg_id, arrived_at,
           coalesce(body ->> '$.after.source_table', body ->> '$.before.source_table') AS source_table,
           (body ->> '$.after.source_table') IS NOT NULL AS sets_rule,
           body ->> '$.after.sink_table' AS sink_table,
           string_split(body ->> '$.after.sink_columns', ',') AS listed,
           string_split(coalesce(body ->> '$.after.sink_pk', 'id'), ',') AS keyed
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM table_process)
)
WHERE source_table IS NOT NULL
