-- with: changes
SELECT * FROM changes WHERE id IS NOT NULL AND type IN ('insert', 'bootstrap-insert', 'update', 'delete')
