-- with: versions
SELECT id AS order_id,
       last(data ->> 'user_id' ORDER BY ts, msg_id) AS user_id,
       last(data ->> 'order_status' ORDER BY ts, msg_id) AS status,
       min(ts) FILTER (type = 'insert') AS placed_ts,
       min(ts) FILTER (moved_to = '1002') AS paid_ts,
       min(ts) FILTER (moved_to = '1003') AS cancelled_ts,
       min(ts) FILTER (moved_to = '1004') AS received_ts,
       min(ts) FILTER (moved_to = '1005') AS refund_asked_ts,
       min(ts) FILTER (moved_to = '1006') AS refunded_ts,
       paid_ts - placed_ts AS seconds_to_pay
FROM (
    SELECT *, CASE WHEN type = 'update' AND (old ->> 'order_status') IS NOT NULL
                   THEN data ->> 'order_status' END AS moved_to
    FROM versions
    WHERE source_table = 'order_info'
)
GROUP BY id
