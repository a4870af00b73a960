-- with: changes_with_rules
SELECT sink_table, pk, msg_id AS stored_msg_id, ts AS stored_ts, max(ts) OVER same_row AS newest_ts
FROM changes_with_rules
WHERE in_force AND usable AND pk IS NOT NULL
WINDOW same_row AS (PARTITION BY sink_table, pk)
QUALIFY msg_id = max(msg_id) OVER same_row AND ts < newest_ts
