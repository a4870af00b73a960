-- with: changes, rule_edits
SELECT *,
       rule_id = max(rule_id) FILTER (edited_at <= arrived_at) OVER (PARTITION BY msg_id) AS in_force,
       [(data ->> name) FOR name IN key_columns] AS key_values,
       CASE WHEN list_count(key_values) = len(key_values) THEN array_to_string(key_values, '|') END AS pk
FROM changes JOIN rule_edits USING (source_table)
WHERE type IN ('insert', 'update', 'bootstrap-insert')
