-- with: traffic_channel_daily
SELECT visit_date,
       sum(page_views)::BIGINT AS page_views,
       coalesce(sum(page_views) FILTER (is_new = '1'), 0)::BIGINT AS new_views,
       sum(unique_visits)::BIGINT AS unique_visits,
       sum(bounces)::BIGINT AS bounces
FROM traffic_channel_daily
GROUP BY visit_date
