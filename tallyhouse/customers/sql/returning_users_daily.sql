-- with: page_views
SELECT day AS visit_date, count(*) AS visitors,
       count(*) FILTER (previous_day IS NULL) AS first_seen,
       count(*) FILTER (day - previous_day > 7) AS won_back
FROM (
    SELECT day, (SELECT max(day) FROM page_views WHERE uid = visit.uid AND day < visit.day) AS previous_day
    FROM (SELECT DISTINCT uid, day FROM page_views WHERE uid IS NOT NULL) visit
)
GROUP BY ALL
