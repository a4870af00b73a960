-- with: versions
SELECT *
FROM versions
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY ts DESC, msg_id DESC) = 1 AND type != 'delete'
