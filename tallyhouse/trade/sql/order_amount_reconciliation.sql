-- with: sold_lines, placed_orders
SELECT order_id,
       CASE WHEN ts IS NULL THEN 'no_header'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL OR readable < lines THEN 'unreadable'
            WHEN total_amount != summed THEN 'mismatch' END AS problem,
       total_amount AS header_amount,
       coalesce(summed, 0)::DECIMAL(26, 2) AS line_amount,
       coalesce(lines, 0) AS line_count
FROM placed_orders
FULL JOIN (
    SELECT order_id, count(*) AS lines, count(amount) AS readable, sum(amount) AS summed
    FROM sold_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id
) USING (order_id)
WHERE problem IS NOT NULL
