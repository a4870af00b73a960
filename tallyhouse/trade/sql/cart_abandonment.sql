-- with: changes, first_inserts, placed_orders, sold_lines
SELECT day AS cart_date, sku_id, count(*) AS carts, count(*) FILTER (has_time AND NOT was_ordered) AS open,
       count(*) FILTER (NOT has_time AND NOT was_ordered) AS abandoned,
       abandoned / nullif(carts - open, 0) AS abandonment_rate
FROM (
    SELECT *, ts + 86400 >= (
        SELECT max(ts) FROM changes WHERE source_table IN ('cart_info', 'order_detail', 'order_info')
    ) AS has_time, EXISTS (
        SELECT 1
        FROM sold_lines line JOIN placed_orders USING (order_id)
        WHERE user_id = cart.user_id AND line.sku_id = cart.sku_id AND line.ts BETWEEN cart.ts AND cart.ts + 86400
    ) AS was_ordered
    FROM (
        SELECT day, ts, data ->> 'user_id' AS user_id, data ->> 'sku_id' AS sku_id
        FROM first_inserts
        WHERE source_table = 'cart_info'
    ) cart
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
)
GROUP BY day, sku_id
