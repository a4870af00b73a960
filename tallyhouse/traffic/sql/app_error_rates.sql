-- with: log_records
WITH records AS (
    SELECT day, version, mid, json_type(body, '$.err') = 'OBJECT' AS is_error, body ->> '$.err.error_code' AS code
    FROM log_records
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY day, version, code) AS code_count FROM records
)
SELECT day AS log_date, version,
       count(*) AS records,
       count(*) FILTER (is_error) AS errors,
       count(DISTINCT mid) FILTER (is_error) AS devices_hit,
       errors / count(*) AS error_rate,
       first(code ORDER BY code_count DESC, code) FILTER (code IS NOT NULL) AS top_error_code
FROM ranked
GROUP BY day, version
