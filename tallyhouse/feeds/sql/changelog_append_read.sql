-- with: profile_messages
SELECT msg_id, id, name, age FROM profile_messages WHERE is_object
