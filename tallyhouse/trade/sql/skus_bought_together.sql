-- with: sold_lines
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS holding
    FROM (SELECT DISTINCT order_id, sku_id FROM sold_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS together, a.holding AS orders_a, b.holding AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.holding, b.holding
HAVING count(*) >= 2
