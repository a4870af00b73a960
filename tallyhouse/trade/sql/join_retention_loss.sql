-- with: inserts, payments, status_changes
WITH limits (join_name, seconds) AS (
    VALUES ('cancel', 3600), ('pay', 1800), ('refund', 600)
), happenings AS (
    SELECT 'cancel' AS join_name, msg_id, id AS order_id, ts FROM status_changes WHERE status = '1003'
    UNION ALL SELECT 'pay', msg_id, order_id, ts FROM payments
    UNION ALL SELECT 'refund', msg_id, data ->> 'order_id', ts FROM inserts WHERE source_table = 'order_refund_info'
), partners AS (
    SELECT unnest(['cancel', 'pay']) AS join_name, data ->> 'order_id' AS order_id, ts
    FROM inserts
    WHERE source_table = 'order_detail'
    UNION ALL SELECT 'refund', id, ts FROM status_changes WHERE status = '1005'
), gaps AS (
    SELECT join_name, msg_id, min(abs(happenings.ts - partners.ts)) AS gap
    FROM happenings LEFT JOIN partners USING (join_name, order_id)
    GROUP BY ALL
)
SELECT join_name,
       count(msg_id) AS events,
       count(msg_id) FILTER (gap <= seconds) AS in_time,
       count(msg_id) FILTER (gap > seconds) AS too_far,
       count(msg_id) FILTER (gap IS NULL) AS no_partner,
       max(gap) AS max_gap
FROM limits LEFT JOIN gaps USING (join_name)
GROUP BY join_name
