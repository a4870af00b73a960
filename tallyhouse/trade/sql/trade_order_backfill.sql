-- with: inserts, first_inserts
WITH extras AS (
    SELECT source_table, data, data ->> 'order_detail_id' AS line_id
    FROM inserts
    QUALIFY row_number() OVER (PARTITION BY source_table, line_id ORDER BY msg_id) = 1
)
SELECT line.id,
       header.id AS order_id,
       header.data ->> 'user_id' AS user_id,
       header.data ->> 'province_id' AS province_id,
       line.data ->> 'sku_id' AS sku_id,
       activity.data ->> 'activity_id' AS activity_id,
       activity.data ->> 'activity_rule_id' AS activity_rule_id,
       coupon.data ->> 'coupon_id' AS coupon_id,
       dic_name AS source_type_name,
       @integer(line.data ->> 'sku_num') AS sku_num,
       TRY_CAST(@amount(line.data ->> 'order_price') * sku_num AS DECIMAL(26, 2)) AS split_original_amount,
       @amount(line.data ->> 'split_total_amount') AS split_total_amount,
       line.day AS order_date,
       line.ts
FROM first_inserts line
JOIN base_dic ON dic_code = (line.data ->> 'source_type')
JOIN first_inserts header ON header.source_table = 'order_info' AND header.id = (line.data ->> 'order_id')
LEFT JOIN extras activity ON activity.source_table = 'order_detail_activity' AND activity.line_id = line.id
LEFT JOIN extras coupon ON coupon.source_table = 'order_detail_coupon' AND coupon.line_id = line.id
WHERE line.source_table = 'order_detail'
