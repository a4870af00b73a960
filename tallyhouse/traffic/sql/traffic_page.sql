-- with: corrected_records
SELECT msg_id, mid, uid, is_new, channel, version, page_id,
       body ->> '$.page.last_page_id' AS last_page_id,
       body ->> '$.page.item' AS item,
       body ->> '$.page.item_type' AS item_type,
       during_time, ts
FROM corrected_records
WHERE is_view
