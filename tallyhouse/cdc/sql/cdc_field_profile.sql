-- with: changes, change_fields
SELECT source_table, field,
       count(*) AS present,
       count(*) - count(value) AS null_values,
       total - count(*) AS absent,
       max(length(value))::INTEGER AS max_length,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM change_fields
JOIN (SELECT source_table, count(*) AS total FROM changes GROUP BY ALL) USING (source_table)
GROUP BY source_table, field, total
