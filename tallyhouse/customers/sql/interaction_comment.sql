-- with: inserts
SELECT id, data ->> 'user_id' AS user_id, data ->> 'sku_id' AS sku_id, data ->> 'order_id' AS order_id,
       @date_id(data ->> 'create_time') AS data_id, data ->> 'create_time' AS create_time,
       dic_code AS appraise_code, dic_name AS appraise_name, ts
FROM inserts JOIN base_dic ON dic_code = (data ->> 'appraise')
WHERE source_table = 'comment_info'
