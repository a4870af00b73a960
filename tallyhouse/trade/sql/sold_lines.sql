-- with: first_inserts
SELECT id, ts, day, data ->> 'order_id' AS order_id, data ->> 'sku_id' AS sku_id,
       @amount(data ->> 'split_total_amount') AS amount, @integer(data ->> 'sku_num') AS units
FROM first_inserts
WHERE source_table = 'order_detail'
