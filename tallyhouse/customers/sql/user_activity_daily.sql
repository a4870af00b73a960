-- with: distinct_views, first_inserts
SELECT user_id, day AS activity_date,
       count(*) FILTER (kind = 'view') AS page_views,
       count(*) FILTER (kind = 'cart_info') AS cart_adds,
       count(*) FILTER (kind = 'favor_info') AS favors,
       count(*) FILTER (kind = 'coupon_use') AS coupons,
       count(*) FILTER (kind = 'order_info') AS orders,
       count(*) FILTER (kind = 'order_refund_info') AS refunds,
       count(*) FILTER (kind = 'comment_info') AS reviews,
       coalesce(sum(amount) FILTER (kind = 'order_info'), 0)::DECIMAL(26, 2) AS order_amount
FROM (
    SELECT data ->> 'user_id' AS user_id, day, source_table AS kind, @amount(data ->> 'total_amount') AS amount
    FROM first_inserts
    WHERE source_table IN ('cart_info', 'favor_info', 'coupon_use', 'order_info', 'order_refund_info', 'comment_info')
    UNION ALL
    SELECT uid, day, 'view', NULL FROM distinct_views
)
WHERE user_id IS NOT NULL
GROUP BY user_id, day
