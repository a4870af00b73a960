-- with: order_log
SELECT id, order_id, user_id, order_status, sku_id, activity_id, activity_rule_id, coupon_id,
       split_total_amount, type, od_ts, oi_ts
FROM order_log
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY oi_ts DESC, msg_ids DESC) = 1
