-- with: session_views
SELECT step, from_page, to_page, exits,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY step, from_page) AS share
FROM (
    SELECT (row_number() OVER visit)::INTEGER AS step,
           page_id AS from_page,
           lead(page_id) OVER visit AS to_page,
           lead(msg_id) OVER visit IS NULL AS exits
    FROM session_views
    WINDOW visit AS (PARTITION BY mid, session ORDER BY ts, msg_id)
)
GROUP BY step, from_page, to_page, exits
