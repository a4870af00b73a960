-- with: profile_messages
SELECT key_id AS id, name, age, msg_id
FROM profile_messages
WHERE key_id IS NOT NULL AND (payload IS NULL OR is_object)
QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY msg_id DESC) = 1 AND payload IS NOT NULL
