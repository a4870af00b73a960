-- with: sold_lines, live_rows, dim_sku_wide
WITH RECURSIVE categories AS (
    SELECT id, data ->> 'name' AS name, data ->> 'parent_id' AS parent_id
    FROM live_rows
    WHERE source_table = 'base_category'
), subtrees (top, member) AS (
    SELECT id, id FROM categories
    UNION
    SELECT top, id FROM subtrees JOIN categories ON parent_id = member
)
SELECT top AS category_id, name, parent_id,
       count(DISTINCT member)::INTEGER AS subtree_size,
       count(line.id) AS lines,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount
FROM subtrees
JOIN categories ON categories.id = top
LEFT JOIN (FROM sold_lines JOIN dim_sku_wide USING (sku_id)) line ON line.category_id = member
GROUP BY top, name, parent_id
