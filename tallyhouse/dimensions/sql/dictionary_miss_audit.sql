-- with: used_codes
SELECT source_table, field, code, count(*) AS changes, count(DISTINCT id) AS source_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM used_codes ANTI JOIN base_dic ON dic_code = code
GROUP BY ALL
