-- with: changes, inserts
SELECT line.id,
       line.data ->> 'order_id' AS order_id,
       header.data ->> 'user_id' AS user_id,
       header.data ->> 'order_status' AS order_status,
       line.data ->> 'sku_id' AS sku_id,
       line.data ->> 'sku_name' AS sku_name,
       header.data ->> 'province_id' AS province_id,
       activity.data ->> 'activity_id' AS activity_id,
       activity.data ->> 'activity_rule_id' AS activity_rule_id,
       coupon.data ->> 'coupon_id' AS coupon_id,
       @date_id(line.data ->> 'create_time') AS date_id,
       line.data ->> 'create_time' AS create_time,
       @date_id(header.data ->> 'operate_time') AS operate_date_id,
       header.data ->> 'operate_time' AS operate_time,
       line.data ->> 'source_id' AS source_id,
       dic_code AS source_type,
       dic_name AS source_type_name,
       line.data ->> 'sku_num' AS sku_num,
       (@amount(line.data ->> 'order_price') * @integer(line.data ->> 'sku_num'))::VARCHAR AS split_original_amount,
       line.data ->> 'split_activity_amount' AS split_activity_amount,
       line.data ->> 'split_coupon_amount' AS split_coupon_amount,
       line.data ->> 'split_total_amount' AS split_total_amount,
       header.type,
       header.old ->> 'order_status' AS old_order_status,
       line.ts AS od_ts,
       header.ts AS oi_ts,
       [header.msg_id, line.msg_id, activity.msg_id, coupon.msg_id] AS msg_ids
FROM inserts line
JOIN base_dic ON dic_code = (line.data ->> 'source_type')
JOIN changes header
    ON header.source_table = 'order_info' AND header.type IN ('insert', 'update')
    AND header.id = (line.data ->> 'order_id') AND abs(header.ts - line.ts) <= 3600
LEFT JOIN inserts activity
    ON activity.source_table = 'order_detail_activity'
    AND (activity.data ->> 'order_detail_id') = line.id AND abs(activity.ts - line.ts) <= 3600
LEFT JOIN inserts coupon
    ON coupon.source_table = 'order_detail_coupon'
    AND (coupon.data ->> 'order_detail_id') = line.id AND abs(coupon.ts - line.ts) <= 3600
WHERE line.source_table = 'order_detail'
