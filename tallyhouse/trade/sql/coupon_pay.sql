-- with: updates
SELECT id, data ->> 'coupon_id' AS coupon_id, data ->> 'order_id' AS order_id, data ->> 'user_id' AS user_id,
       @date_id(data ->> 'used_time') AS date_id, data ->> 'used_time' AS payment_time, ts
FROM updates
WHERE source_table = 'coupon_use' AND (old ->> 'used_time') IS NULL AND payment_time IS NOT NULL
