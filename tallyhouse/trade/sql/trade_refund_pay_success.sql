-- with: refund_payment_log
SELECT * EXCLUDE (type, msg_ids) FROM refund_payment_log
