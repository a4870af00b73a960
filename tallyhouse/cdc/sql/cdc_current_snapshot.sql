-- with: live_rows, change_fields
SELECT source_table, id, msg_id, type, ts, count(value)::INTEGER AS filled_fields
FROM live_rows JOIN change_fields USING (msg_id, source_table, ts)
GROUP BY ALL
