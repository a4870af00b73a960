-- with: first_inserts, page_views
SELECT order_date, attributed, channel, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(26, 2) AS amount
FROM (
    SELECT placed.day AS order_date, touch.msg_id IS NOT NULL AS attributed, touch.channel,
           data ->> 'user_id' AS user_id, @amount(data ->> 'total_amount') AS amount
    FROM first_inserts placed
    LEFT JOIN page_views touch
        ON touch.uid = (data ->> 'user_id') AND placed.ts - touch.ts // 1000 BETWEEN 0 AND 86400
    WHERE source_table = 'order_info'
    QUALIFY row_number() OVER (PARTITION BY placed.id ORDER BY touch.ts DESC, touch.msg_id DESC) = 1
)
GROUP BY ALL
