-- with: updates
SELECT *, data ->> 'order_status' AS status
FROM updates
WHERE source_table = 'order_info' AND (old ->> 'order_status') IS NOT NULL
