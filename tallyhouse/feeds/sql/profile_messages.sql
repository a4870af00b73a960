SELECT msg_id, payload, key ->> '$.id' AS key_id, json_type(body) = 'OBJECT' AS is_object,
       body ->> '$.id' AS id, body ->> '$.name' AS name, @int32(body ->> '$.age') AS age
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body,
           CASE WHEN json_valid(msg_key) THEN msg_key END AS key
    FROM profile_changelog
)
