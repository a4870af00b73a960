-- with: inserts, status_changes
SELECT request.id,
       request.data ->> 'user_id' AS user_id,
       request.data ->> 'order_id' AS order_id,
       request.data ->> 'sku_id' AS sku_id,
       header.data ->> 'province_id' AS province_id,
       @date_id(request.data ->> 'create_time') AS date_id,
       request.data ->> 'create_time' AS create_time,
       kind.dic_code AS refund_type_code,
       kind.dic_name AS refund_type_name,
       reason.dic_code AS refund_reason_type_code,
       reason.dic_name AS refund_reason_type_name,
       request.data ->> 'refund_reason_txt' AS refund_reason_txt,
       request.data ->> 'refund_num' AS refund_num,
       request.data ->> 'refund_amount' AS refund_amount,
       request.ts
FROM inserts request
JOIN status_changes header ON header.id = (request.data ->> 'order_id') AND abs(header.ts - request.ts) <= 600
JOIN base_dic kind ON kind.dic_code = (request.data ->> 'refund_type')
JOIN base_dic reason ON reason.dic_code = (request.data ->> 'refund_reason_type')
WHERE request.source_table = 'order_refund_info' AND header.status = '1005'
