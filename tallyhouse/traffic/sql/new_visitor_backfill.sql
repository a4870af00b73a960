-- with: log_records
SELECT mid, first_day,
       count(*) AS records,
       count(*) FILTER (claims) AS claimed_new,
       count(*) FILTER (claims AND day != first_day) AS corrected
FROM (
    SELECT mid, day, claimed_new = '1' AS claims,
           first_value(CASE WHEN claimed_new = '1' THEN day ELSE day - 1 END)
               OVER (PARTITION BY mid ORDER BY ts, msg_id) AS first_day
    FROM log_records
)
GROUP BY mid, first_day
