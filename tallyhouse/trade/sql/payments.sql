-- with: updates
SELECT *, data ->> 'order_id' AS order_id
FROM updates
WHERE source_table = 'payment_info' AND (old ->> 'payment_status') IS NOT NULL AND (data ->> 'payment_status') = '1602'
