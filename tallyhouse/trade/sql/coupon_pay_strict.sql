-- with: updates
SELECT id, data ->> 'coupon_id' AS coupon_id, data ->> 'order_id' AS order_id, data ->> 'user_id' AS user_id,
       @date_id(data ->> 'used_time') AS date_id, data ->> 'used_time' AS payment_time, ts
FROM updates
WHERE source_table = 'coupon_use' AND id IS NOT NULL AND payment_time IS NOT NULL
    AND list_contains(json_keys(old), 'used_time') AND (old ->> 'used_time') IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, msg_id) = 1
