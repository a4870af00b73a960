-- with: page_views, inserts, payments
WITH steps AS (
    SELECT source_table, data ->> 'user_id' AS uid, day, ts FROM inserts WHERE source_table != 'payment_info'
    UNION ALL SELECT source_table, data ->> 'user_id', day, ts FROM payments
), viewers AS (
    SELECT uid, day, min(ts // 1000) AS since FROM page_views WHERE sku_id IS NOT NULL AND uid IS NOT NULL GROUP BY ALL
), carters AS (
    SELECT uid, day, min(ts) AS since FROM viewers JOIN steps USING (uid, day)
    WHERE source_table = 'cart_info' AND ts >= viewers.since GROUP BY ALL
), orderers AS (
    SELECT uid, day, min(ts) AS since FROM carters JOIN steps USING (uid, day)
    WHERE source_table = 'order_info' AND ts >= carters.since GROUP BY ALL
), payers AS (
    SELECT uid, day, min(ts) AS since FROM orderers JOIN steps USING (uid, day)
    WHERE source_table = 'payment_info' AND ts >= orderers.since GROUP BY ALL
)
SELECT day AS funnel_date, count(*) AS viewed, count(carters.since) AS carted, count(orderers.since) AS ordered,
       count(payers.since) AS paid
FROM viewers
LEFT JOIN carters USING (uid, day)
LEFT JOIN orderers USING (uid, day)
LEFT JOIN payers USING (uid, day)
GROUP BY day
