-- with: changes_with_rules
SELECT sink_table, pk, column_name, data ->> ('/' || column_name) AS column_value
FROM (SELECT *, unnest(sink_columns) AS column_name FROM changes_with_rules WHERE in_force AND usable)
WHERE pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sink_table, pk, column_name ORDER BY msg_id DESC) = 1
