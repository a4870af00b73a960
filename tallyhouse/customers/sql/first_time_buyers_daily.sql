-- with: trade_order_detail, trade_pay_success
SELECT @local_time(ts)::DATE AS trade_date,
       count(*) FILTER (is_order) AS first_orders,
       count(*) FILTER (NOT is_order) AS first_payments
FROM (
    SELECT true AS is_order, user_id, min(ts) AS ts FROM trade_order_detail GROUP BY user_id
    UNION ALL
    SELECT false, user_id, min(ts) FROM trade_pay_success GROUP BY user_id
)
WHERE user_id IS NOT NULL
GROUP BY ALL
