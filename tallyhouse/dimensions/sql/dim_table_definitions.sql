-- with: rule_edits
SELECT source_table, column_name, sink_table,
       list_position(sink_columns, column_name) AS position,
       list_position(key_columns, column_name) AS key_position
FROM (SELECT *, unnest(sink_columns) AS column_name FROM rule_edits WHERE is_final AND usable)
