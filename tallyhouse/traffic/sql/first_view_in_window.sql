-- with: page_views
SELECT uid, day AS visit_date, ts // 2000 * 2000 AS window_start,
       count(*) OVER (PARTITION BY uid, ts // 2000) AS window_views,
       msg_id, mid, page_id, ts
FROM page_views
WHERE uid IS NOT NULL AND NOT is_late
QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY ts, msg_id) = 1
