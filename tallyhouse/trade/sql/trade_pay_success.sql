-- with: payments, trade_order_detail
SELECT line.id AS order_detail_id, line.order_id, user_id, sku_id, sku_name, province_id, activity_id,
       activity_rule_id, coupon_id, dic_code AS payment_type_code, dic_name AS payment_type_name,
       data ->> 'callback_time' AS callback_time, source_id, source_type_code, source_type_name, sku_num,
       split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, payments.ts
FROM payments
JOIN base_dic ON dic_code = (data ->> 'payment_type')
JOIN trade_order_detail line ON line.order_id = payments.order_id AND abs(line.ts - payments.ts) <= 1800
