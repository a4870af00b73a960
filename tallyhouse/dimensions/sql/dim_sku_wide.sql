-- with: live_rows
SELECT sku.id AS sku_id,
       sku.data ->> 'sku_name' AS sku_name,
       @amount(sku.data ->> 'price') AS price,
       sku.data ->> 'tm_id' AS tm_id,
       trademark.data ->> 'tm_name' AS tm_name,
       sku.data ->> 'category_id' AS category_id,
       category.data ->> 'name' AS category_name,
       parent.data ->> 'name' AS parent_category_name
FROM live_rows sku
LEFT JOIN live_rows trademark ON trademark.source_table = 'base_trademark' AND trademark.id = (sku.data ->> 'tm_id')
LEFT JOIN live_rows category ON category.source_table = 'base_category' AND category.id = (sku.data ->> 'category_id')
LEFT JOIN live_rows parent ON parent.source_table = 'base_category' AND parent.id = (category.data ->> 'parent_id')
WHERE sku.source_table = 'sku_info'
