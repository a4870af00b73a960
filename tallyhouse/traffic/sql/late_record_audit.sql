-- with: log_records
SELECT day AS log_date,
       count(*) AS records,
       count(*) FILTER (disorder > 0) AS out_of_order,
       count(*) FILTER (disorder > 5000) AS too_disordered,
       max(disorder) AS max_disorder_ms,
       count(*) FILTER (is_late) AS arrived_late
FROM (
    SELECT day, is_late, greatest(max(ts) OVER earlier - ts, 0) AS disorder
    FROM log_records
    WINDOW earlier AS (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY day
