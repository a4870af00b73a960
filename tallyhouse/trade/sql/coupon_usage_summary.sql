-- with: coupon_get, coupon_order, coupon_pay
SELECT coupon_id, count(claimed) AS claimed, count(ordered) AS ordered, count(paid) AS paid,
       median((paid - claimed)::DOUBLE) AS median_wait_seconds
FROM (SELECT coupon_id, id, min(ts) AS claimed FROM coupon_get GROUP BY ALL)
FULL JOIN (SELECT coupon_id, id, min(ts) AS ordered FROM coupon_order GROUP BY ALL) USING (coupon_id, id)
FULL JOIN (SELECT coupon_id, id, min(ts) AS paid FROM coupon_pay GROUP BY ALL) USING (coupon_id, id)
WHERE coupon_id IS NOT NULL AND id IS NOT NULL
GROUP BY coupon_id
