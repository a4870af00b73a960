-- with: first_inserts, page_views
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_offset, cohort_size,
       count(DISTINCT uid) AS active_users, count(DISTINCT uid) / cohort_size AS retention
FROM (
    SELECT id AS uid, day AS cohort_date, count(*) OVER (PARTITION BY day) AS cohort_size
    FROM first_inserts
    WHERE source_table = 'user_info'
)
JOIN page_views USING (uid)
WHERE day >= cohort_date
GROUP BY cohort_date, day, cohort_size
