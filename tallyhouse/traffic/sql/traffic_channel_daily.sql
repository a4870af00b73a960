-- with: corrected_records, unique_visit_detail, user_jump_detail
SELECT day AS visit_date, channel, version, is_new,
       count(*) AS page_views,
       count(DISTINCT mid) AS devices,
       count(*) FILTER (is_entry) AS entries,
       count(*) FILTER (msg_id IN (SELECT msg_id FROM unique_visit_detail)) AS unique_visits,
       count(*) FILTER (is_bounce) AS bounces,
       bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT *, msg_id IN (SELECT msg_id FROM user_jump_detail) AS is_bounce FROM corrected_records WHERE is_view)
GROUP BY day, channel, version, is_new
