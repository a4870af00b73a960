-- with: inserts
SELECT id AS user_id, @date_id(data ->> 'create_time') AS date_id, data ->> 'create_time' AS create_time, ts
FROM inserts
WHERE source_table = 'user_info'
