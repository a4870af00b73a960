-- with: trade_order_refund
SELECT id, order_id, sku_id, date_id, refund_reason_type_name, refund_reason_txt, refund_amount, ts
FROM trade_order_refund
