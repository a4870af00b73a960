-- with: changes, updates, payments, placed_orders
SELECT order_id, user_id, total_amount, placed.ts + 1800 AS deadline_ts
FROM placed_orders placed
ANTI JOIN (
    SELECT order_id, ts FROM payments
    UNION ALL SELECT id, ts FROM updates WHERE source_table = 'order_info' AND (data ->> 'order_status') = '1003'
) settled ON settled.order_id = placed.order_id AND settled.ts <= placed.ts + 1800
WHERE deadline_ts < (SELECT max(ts) FROM changes)
