-- with: refund_payment_log
SELECT * EXCLUDE (payment_type_code, type, msg_ids)
FROM refund_payment_log
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_ids DESC) = 1 AND type != 'delete'
