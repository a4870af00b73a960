-- with: changes
SELECT id, data ->> 'user_id' AS user_id, data ->> 'sku_id' AS sku_id, data ->> 'source_id' AS source_id,
       dic_code AS source_type_code, dic_name AS source_type_name,
       CASE type WHEN 'insert' THEN quantity ELSE TRY_CAST(quantity::BIGINT - old_quantity AS INTEGER) END AS sku_num,
       ts
FROM (SELECT *, @int32(data ->> 'sku_num') AS quantity, @int32(old ->> 'sku_num') AS old_quantity FROM changes)
JOIN base_dic ON dic_code = (data ->> 'source_type')
WHERE source_table = 'cart_info' AND (type = 'insert' OR type = 'update' AND quantity > old_quantity)
