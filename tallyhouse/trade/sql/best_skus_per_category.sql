-- with: sold_lines, dim_sku_wide
SELECT order_date, category_id,
       (row_number() OVER (PARTITION BY order_date, category_id ORDER BY amount DESC, sku_id))::INTEGER AS rank,
       sku_id, amount, units
FROM (
    SELECT day AS order_date, sku_id,
           coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount,
           coalesce(sum(units), 0)::BIGINT AS units
    FROM sold_lines
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN dim_sku_wide USING (sku_id)
QUALIFY rank <= 3
