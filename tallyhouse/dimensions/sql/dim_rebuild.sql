-- with: changes_with_rules
WITH winners AS (
    FROM changes_with_rules
    WHERE is_final AND usable AND pk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sink_table, pk ORDER BY ts DESC, msg_id DESC) = 1
)
SELECT sink_table, pk, column_name, data ->> ('/' || column_name) AS column_value
FROM (SELECT *, unnest(sink_columns) AS column_name FROM winners)
