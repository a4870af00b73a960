-- with: updates
SELECT id, data ->> 'coupon_id' AS coupon_id, data ->> 'order_id' AS order_id, data ->> 'user_id' AS user_id,
       @date_id(data ->> 'using_time') AS date_id, data ->> 'using_time' AS order_time, ts
FROM updates
WHERE source_table = 'coupon_use' AND (old ->> 'coupon_status') = '1401' AND (data ->> 'coupon_status') = '1402'
