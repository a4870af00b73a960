-- with: changes
SELECT day AS commit_date, source_table, count(*) AS changes,
       count(*) FILTER (lag > 60) AS over_a_minute,
       count(*) FILTER (lag > 3600) AS over_an_hour,
       count(*) FILTER (lag > 86400) AS over_a_day,
       max(lag) AS max_lag_seconds
FROM (SELECT *, epoch_ms(arrived_at) // 1000 - ts AS lag FROM changes)
GROUP BY ALL
