-- with: trade_order_detail
SELECT ts // 3600 * 3600 AS window_start, province_id,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(@amount(split_total_amount)), 0)::DECIMAL(26, 2) AS amount
FROM (SELECT DISTINCT id, order_id, province_id, split_total_amount, ts FROM trade_order_detail)
GROUP BY ALL
