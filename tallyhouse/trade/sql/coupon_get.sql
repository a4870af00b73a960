-- with: inserts
SELECT id, data ->> 'coupon_id' AS coupon_id, data ->> 'user_id' AS user_id,
       @date_id(data ->> 'get_time') AS date_id, data ->> 'get_time' AS get_time, ts
FROM inserts
WHERE source_table = 'coupon_use'
