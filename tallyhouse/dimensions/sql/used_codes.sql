-- with: changes
SELECT msg_id, source_table, type, id, field, data ->> field AS code, ts
FROM changes
JOIN (
    VALUES ('cart_info', 'source_type'), ('order_detail', 'source_type'), ('payment_info', 'payment_type'),
           ('refund_payment', 'payment_type'), ('order_refund_info', 'refund_type'),
           ('order_refund_info', 'refund_reason_type'), ('comment_info', 'appraise')
) coded (source_table, field) USING (source_table)
