-- with: corrected_records
SELECT msg_id, mid, uid, is_new, channel, version,
       body ->> '$.start.entry' AS entry,
       @integer(body ->> '$.start.loading_time') AS loading_time,
       body ->> '$.err.error_code' AS error_code,
       ts
FROM corrected_records
WHERE is_start
