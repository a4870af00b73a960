-- with: first_inserts
SELECT id AS order_id, ts, day, data ->> 'user_id' AS user_id, @amount(data ->> 'total_amount') AS total_amount
FROM first_inserts
WHERE source_table = 'order_info'
