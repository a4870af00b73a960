-- with: versions
WITH sequenced AS (
    SELECT *, lag(type) OVER source_row AS previous_type, lag(data) OVER source_row AS previous_data
    FROM (FROM versions QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1)
    WINDOW source_row AS (PARTITION BY source_table, id ORDER BY ts, msg_id)
), compared AS (
    SELECT *,
           list_sort([name FOR name IN json_keys(old) IF (old ->> name) IS DISTINCT FROM (previous_data ->> name)])
               AS differing
    FROM sequenced
    WHERE type = 'update'
)
SELECT msg_id, source_table, id, ts,
       CASE WHEN previous_type IS NULL THEN 'no_predecessor'
            WHEN previous_type = 'delete' THEN 'after_delete'
            WHEN len(differing) > 0 THEN 'old_mismatch' END AS problem,
       CASE WHEN problem = 'old_mismatch' THEN array_to_string(differing, ',') END AS fields
FROM compared
WHERE problem IS NOT NULL
