-- with: change_messages
SELECT outcome, source_table, type, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM change_messages
WHERE outcome = 'ok'
GROUP BY ALL
UNION ALL
SELECT outcome, NULL, NULL, count(*), NULL, NULL FROM change_messages WHERE outcome != 'ok' GROUP BY outcome
