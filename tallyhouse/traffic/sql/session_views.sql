-- with: distinct_views
SELECT *, sum(starts::INTEGER) OVER (PARTITION BY mid ORDER BY ts, msg_id) AS session
FROM (
    SELECT *, is_entry OR coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, msg_id) > 1800000, true) AS starts
    FROM distinct_views
)
