-- with: log_records
SELECT *, CASE WHEN claimed_new = '1' AND day != first_day THEN '0' ELSE claimed_new END AS is_new
FROM (
    SELECT *,
           first_value(CASE WHEN claimed_new = '1' THEN day ELSE day - 1 END)
               OVER (PARTITION BY mid ORDER BY msg_id) AS first_day
    FROM log_records
)
