-- with: changes, inserts, updates
SELECT payment.id,
       header.data ->> 'user_id' AS user_id,
       payment.data ->> 'order_id' AS order_id,
       payment.data ->> 'sku_id' AS sku_id,
       header.data ->> 'province_id' AS province_id,
       dic_code AS payment_type_code,
       dic_name AS payment_type_name,
       @date_id(payment.data ->> 'callback_time') AS date_id,
       payment.data ->> 'callback_time' AS callback_time,
       request.data ->> 'refund_num' AS refund_num,
       payment.data ->> 'total_amount' AS refund_amount,
       payment.ts,
       payment.type,
       [payment.msg_id, request.msg_id, header.msg_id] AS msg_ids
FROM changes payment
JOIN base_dic ON dic_code = (payment.data ->> 'payment_type')
JOIN inserts request
    ON request.source_table = 'order_refund_info' AND abs(request.ts - payment.ts) <= 600
    AND (request.data ->> 'order_id') = (payment.data ->> 'order_id')
    AND (request.data ->> 'sku_id') = (payment.data ->> 'sku_id')
JOIN updates header
    ON header.source_table = 'order_info' AND abs(header.ts - payment.ts) <= 600
    AND header.id = (payment.data ->> 'order_id')
WHERE payment.source_table = 'refund_payment'
