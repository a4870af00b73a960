-- with: session_views
SELECT nullif(lag(sku_id) OVER (PARTITION BY mid, session ORDER BY ts, msg_id), sku_id) AS from_sku, sku_id
FROM session_views
WHERE sku_id IS NOT NULL
