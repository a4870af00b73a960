-- with: changes
SELECT DISTINCT type, data ->> 'order_status' AS new_status, old ->> 'order_status' AS old_status
FROM changes
WHERE source_table = 'order_info'
