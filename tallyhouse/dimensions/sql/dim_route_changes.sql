-- with: changes_with_rules
SELECT msg_id, sink_table, replace(type, 'bootstrap-', '') AS ods_db_type, pk,
       coalesce(array_to_string(list_sort(kept), ','), '') AS kept_fields,
       (len(json_keys(data)) - len(kept))::INTEGER AS dropped_fields
FROM (SELECT *, list_intersect(json_keys(data), sink_columns) AS kept FROM changes_with_rules)
WHERE in_force AND usable
