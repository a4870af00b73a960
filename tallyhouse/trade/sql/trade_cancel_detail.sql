-- with: order_log
SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id, date_id,
       create_time, source_id, source_type AS source_type_code, source_type_name, sku_num,
       split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, od_ts AS ts
FROM order_log
WHERE type = 'update' AND old_order_status IS NOT NULL AND order_status = '1003'
