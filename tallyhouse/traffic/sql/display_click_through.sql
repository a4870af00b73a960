-- with: distinct_views
WITH followed AS (
    SELECT body, CASE WHEN lead(ts) OVER device - ts <= 1800000 THEN lead(sku_id) OVER device END AS next_sku
    FROM distinct_views
    WINDOW device AS (PARTITION BY mid ORDER BY ts, msg_id)
)
SELECT shown ->> 'display_type' AS display_type,
       shown ->> 'pos_id' AS pos_id,
       count(*) AS exposures,
       count(*) FILTER ((shown ->> 'item') = next_sku) AS opened,
       opened / exposures AS open_rate
FROM (SELECT next_sku, unnest(json_extract(body, '$.displays[*]')) AS shown FROM followed)
WHERE (shown ->> 'item_type') = 'sku_id' AND (shown ->> 'item') IS NOT NULL
GROUP BY 1, 2
