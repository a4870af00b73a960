-- with: page_views
SELECT uid,
       strftime(@local_time(ts // 2000 * 2), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(@local_time(ts // 2000 * 2 + 2), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS view_count
FROM page_views
WHERE uid IS NOT NULL AND NOT is_late
GROUP BY ALL
