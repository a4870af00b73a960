-- with: changes
SELECT msg_id, source_table, type, id, ts
FROM changes
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1
