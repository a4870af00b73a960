-- with: log_messages
SELECT msg_id, payload, body, mid, ts,
       @local_time(ts // 1000)::DATE AS day,
       epoch_us(arrived_at) - ts * 1000 > 5000000 AS is_late,
       list_contains(json_keys(body), 'start') AS is_start,
       NOT is_start AND coalesce(json_type(body, '$.page') = 'OBJECT', false) AS is_view,
       coalesce(body ->> '$.page.last_page_id', '') = '' AS is_entry,
       body ->> '$.common.uid' AS uid,
       body ->> '$.common.is_new' AS claimed_new,
       body ->> '$.common.channel' AS channel,
       body ->> '$.common.version' AS version,
       body ->> '$.page.page_id' AS page_id,
       CASE WHEN is_view AND (body ->> '$.page.item_type') = 'sku_id' THEN body ->> '$.page.item' END AS sku_id,
       @integer(body ->> '$.page.during_time') AS during_time
FROM log_messages
WHERE reason IS NULL
