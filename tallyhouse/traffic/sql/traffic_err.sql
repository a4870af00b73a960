-- with: corrected_records
SELECT msg_id, mid, uid, is_new, version, page_id,
       body ->> '$.err.error_code' AS error_code,
       body ->> '$.err.msg' AS msg,
       ts
FROM corrected_records
WHERE NOT is_start AND list_contains(json_keys(body), 'err')
