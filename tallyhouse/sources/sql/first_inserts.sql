-- with: inserts
SELECT *
FROM inserts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY msg_id) = 1
