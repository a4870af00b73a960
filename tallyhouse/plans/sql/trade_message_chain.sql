-- with: trade_order_detail, trade_cancel_detail, trade_pay_success
SELECT fact, order_detail_id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id,
       coupon_id, source_type_name, payment_type_name, sku_num, split_total_amount, ts
FROM (
    SELECT 'order' AS fact, id AS order_detail_id, * FROM trade_order_detail
    UNION ALL BY NAME SELECT 'cancel' AS fact, id AS order_detail_id, * FROM trade_cancel_detail
    UNION ALL BY NAME SELECT 'pay' AS fact, * FROM trade_pay_success
)
