-- with: log_messages
SELECT msg_id, reason, payload FROM log_messages WHERE reason IS NOT NULL
