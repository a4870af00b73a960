-- with: page_views
SELECT ts // 3600000 * 3600000 AS window_start, word, count(DISTINCT msg_id) AS searches
FROM (
    SELECT msg_id, ts, unnest(regexp_split_to_array(lower(body ->> '$.page.item'), '[ \t]+')) AS word
    FROM page_views
    WHERE (body ->> '$.page.item_type') = 'keyword' AND NOT is_late
)
WHERE word != ''
GROUP BY ALL
