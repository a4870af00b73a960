-- with: inserts, payments
SELECT order_id,
       CASE WHEN count(*) FILTER (kind = 'order_info') = 0 THEN 'no_order'
            WHEN count(*) FILTER (kind = 'payment_info') > 1 THEN 'paid_twice'
            WHEN count(amount) < count(*) THEN 'unreadable'
            WHEN sum(paid) != sum(ordered) THEN 'wrong_amount'
            WHEN coalesce(sum(refunded), 0) > coalesce(sum(paid), 0) THEN 'refund_too_high' END AS problem,
       count(*) FILTER (kind = 'payment_info') AS payments,
       coalesce(sum(ordered), 0) AS order_amount,
       coalesce(sum(paid), 0) AS payment_amount,
       coalesce(sum(refunded), 0) AS refund_amount
FROM (
    SELECT source_table AS kind, order_id,
           data ->> CASE kind WHEN 'order_refund_info' THEN 'refund_amount' ELSE 'total_amount' END AS figure,
           @amount(figure) AS amount,
           CASE kind WHEN 'order_info' THEN amount END AS ordered,
           CASE kind WHEN 'payment_info' THEN amount END AS paid,
           CASE kind WHEN 'order_refund_info' THEN amount END AS refunded
    FROM (
        SELECT *, id AS order_id FROM inserts WHERE source_table = 'order_info'
        UNION ALL SELECT *, data ->> 'order_id' FROM inserts WHERE source_table = 'order_refund_info'
        UNION ALL SELECT * FROM payments
    )
    WHERE id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY msg_id) = 1
)
GROUP BY order_id
HAVING problem IS NOT NULL
