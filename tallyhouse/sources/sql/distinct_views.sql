-- with: page_views
SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_id) = 1
