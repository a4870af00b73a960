-- with: changes_with_rules
SELECT sink_table, pk, column_name,
       last(value ORDER BY msg_id) AS column_value,
       bool_or(is_early) AS stored_at_stop,
       last(value ORDER BY msg_id) FILTER (is_early) AS value_at_stop
FROM (
    SELECT *, data ->> ('/' || column_name) AS value, arrived_at < (
        SELECT arg_max(arrived_at, msg_id)
        FROM table_process
        WHERE (CASE WHEN json_valid(payload) THEN payload END ->> '$.after.source_table') IS NOT NULL
    ) AS is_early
    FROM (SELECT *, unnest(sink_columns) AS column_name FROM changes_with_rules WHERE in_force AND usable)
)
WHERE pk IS NOT NULL
GROUP BY sink_table, pk, column_name
