-- with: traffic_start, traffic_page, traffic_display, traffic_action, traffic_err, unique_visit_detail
-- with: user_jump_detail, trade_cart_add, trade_order_pre_process, trade_order_detail
-- with: trade_cancel_detail, trade_pay_success, trade_order_refund, trade_refund_pay_success, coupon_get
-- with: coupon_order, coupon_pay, favor_add, interaction_comment, user_register, dim_sync
SELECT 'traffic_start' AS job, count(*) AS row_count FROM traffic_start
UNION ALL SELECT 'traffic_page', count(*) FROM traffic_page
UNION ALL SELECT 'traffic_display', count(*) FROM traffic_display
UNION ALL SELECT 'traffic_action', count(*) FROM traffic_action
UNION ALL SELECT 'traffic_err', count(*) FROM traffic_err
UNION ALL SELECT 'unique_visit_detail', count(*) FROM unique_visit_detail
UNION ALL SELECT 'user_jump_detail', count(*) FROM user_jump_detail
UNION ALL SELECT 'trade_cart_add', count(*) FROM trade_cart_add
UNION ALL SELECT 'trade_order_pre_process', count(*) FROM trade_order_pre_process
UNION ALL SELECT 'trade_order_detail', count(*) FROM trade_order_detail
UNION ALL SELECT 'trade_cancel_detail', count(*) FROM trade_cancel_detail
UNION ALL SELECT 'trade_pay_success', count(*) FROM trade_pay_success
UNION ALL SELECT 'trade_order_refund', count(*) FROM trade_order_refund
UNION ALL SELECT 'trade_refund_pay_success', count(*) FROM trade_refund_pay_success
UNION ALL SELECT 'coupon_get', count(*) FROM coupon_get
UNION ALL SELECT 'coupon_order', count(*) FROM coupon_order
UNION ALL SELECT 'coupon_pay', count(*) FROM coupon_pay
UNION ALL SELECT 'favor_add', count(*) FROM favor_add
UNION ALL SELECT 'interaction_comment', count(*) FROM interaction_comment
UNION ALL SELECT 'user_register', count(*) FROM user_register
UNION ALL SELECT 'dim_sync', count(*) FROM dim_sync
