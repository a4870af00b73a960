-- with: inserts
SELECT id, data ->> 'user_id' AS user_id, data ->> 'sku_id' AS sku_id,
       @date_id(data ->> 'create_time') AS date_id, data ->> 'create_time' AS order_time, ts
FROM inserts
WHERE source_table = 'favor_info'
