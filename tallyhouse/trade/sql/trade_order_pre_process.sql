-- with: order_log
SELECT * EXCLUDE (msg_ids) FROM order_log
