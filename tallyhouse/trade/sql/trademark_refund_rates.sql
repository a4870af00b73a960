-- with: first_inserts, dim_sku_wide
SELECT tm_id, tm_name,
       count(*) FILTER (is_line) AS lines,
       coalesce(sum(@amount(data ->> 'split_total_amount')) FILTER (is_line), 0)::DECIMAL(26, 2) AS sold_amount,
       count(*) FILTER (is_refund) AS refunds,
       coalesce(sum(@amount(data ->> 'refund_amount')) FILTER (is_refund), 0)::DECIMAL(26, 2) AS refund_amount,
       count(*) FILTER (is_comment) AS reviews,
       count(*) FILTER (is_comment AND (data ->> 'appraise') = '1203') AS unhappy_reviews,
       refunds / nullif(lines, 0) AS refund_rate
FROM (
    SELECT data, source_table = 'order_detail' AS is_line, source_table = 'order_refund_info' AS is_refund,
           source_table = 'comment_info' AS is_comment
    FROM first_inserts
)
LEFT JOIN dim_sku_wide ON sku_id = (data ->> 'sku_id')
WHERE is_line OR is_refund OR is_comment
GROUP BY tm_id, tm_name
