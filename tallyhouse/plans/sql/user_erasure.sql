-- with: warehouse_run, versions, live_rows
WITH owners AS (
    SELECT 'traffic_start' AS job, uid AS owner FROM traffic_start
    UNION ALL SELECT 'traffic_page', uid FROM traffic_page
    UNION ALL SELECT 'traffic_display', uid FROM traffic_display
    UNION ALL SELECT 'traffic_action', uid FROM traffic_action
    UNION ALL SELECT 'traffic_err', uid FROM traffic_err
    UNION ALL SELECT 'unique_visit_detail', uid FROM unique_visit_detail
    UNION ALL SELECT 'user_jump_detail', uid FROM user_jump_detail
    UNION ALL SELECT 'trade_cart_add', user_id FROM trade_cart_add
    UNION ALL SELECT 'trade_order_pre_process', user_id FROM trade_order_pre_process
    UNION ALL SELECT 'trade_order_detail', user_id FROM trade_order_detail
    UNION ALL SELECT 'trade_cancel_detail', user_id FROM trade_cancel_detail
    UNION ALL SELECT 'trade_pay_success', user_id FROM trade_pay_success
    UNION ALL SELECT 'trade_order_refund', user_id FROM trade_order_refund
    UNION ALL SELECT 'trade_refund_pay_success', user_id FROM trade_refund_pay_success
    UNION ALL SELECT 'coupon_get', user_id FROM coupon_get
    UNION ALL SELECT 'coupon_order', user_id FROM coupon_order
    UNION ALL SELECT 'coupon_pay', user_id FROM coupon_pay
    UNION ALL SELECT 'favor_add', user_id FROM favor_add
    UNION ALL SELECT 'interaction_comment', user_id FROM interaction_comment
    UNION ALL SELECT 'user_register', user_id FROM user_register
    UNION ALL SELECT 'dim_sync', pk FROM dim_sync WHERE sink_table = 'dim_user_info'
), deleted AS (
    SELECT id FROM versions WHERE source_table = 'user_info'
    EXCEPT SELECT id FROM live_rows WHERE source_table = 'user_info'
)
SELECT job, row_count AS rows_before, count(owner) AS rows_erased, row_count - count(owner) AS rows_after
FROM warehouse_run LEFT JOIN (SELECT * FROM owners WHERE owner IN (FROM deleted)) USING (job)
GROUP BY job, row_count
