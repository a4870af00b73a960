-- with: trade_order_detail, trade_cancel_detail, trade_pay_success
SELECT fact,
       @local_time(ts)::DATE AS fact_date,
       count(*) AS row_count,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(@amount(split_total_amount)), 0)::DECIMAL(26, 2) AS amount
FROM (
    SELECT 'order' AS fact, ts, order_id, split_total_amount FROM trade_order_detail
    UNION ALL SELECT 'cancel', ts, order_id, split_total_amount FROM trade_cancel_detail
    UNION ALL SELECT 'pay', ts, order_id, split_total_amount FROM trade_pay_success
)
GROUP BY ALL
