-- with: change_messages
SELECT msg_id, arrived_at, payload, source_table, type, ts, data, old,
       data ->> 'id' AS id,
       @local_time(ts)::DATE AS day
FROM change_messages
WHERE outcome = 'ok'
