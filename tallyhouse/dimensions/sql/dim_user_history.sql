-- with: versions
WITH states AS (
    SELECT id, ts, type, data ->> 'nick_name' AS nick_name, data ->> 'email' AS email,
           data ->> 'user_level' AS user_level,
           CASE WHEN type != 'delete' THEN to_json([nick_name, email, user_level])::VARCHAR END AS state
    FROM versions
    WHERE source_table = 'user_info'
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY msg_id DESC) = 1
), turns AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ts)
)
SELECT id AS user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to,
       nick_name, email, user_level
FROM turns
QUALIFY type != 'delete'
