-- with: corrected_records
SELECT member, msg_id, pos::INTEGER AS pos, mid AS device, is_new,
       CASE member WHEN 'displays' THEN ts ELSE @integer(element ->> 'ts') END AS ts,
       map_from_entries([
           (name, CASE WHEN list_contains(json_keys(body, '$.page'), name) THEN body ->> ('$.page.' || name)
                       WHEN list_contains(json_keys(body, '$.common'), name) THEN body ->> ('$.common.' || name)
                       ELSE element ->> ('$.' || name) END)
           FOR name IN ['mid', 'uid', 'page_id', 'display_type', 'action_id', 'item', 'item_type', 'pos_id']
       ]) AS fields
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS pos
    FROM (
        SELECT *, 'displays' AS member, json_extract(body, '$.displays[*]') AS elements FROM corrected_records
        UNION ALL
        SELECT *, 'actions', json_extract(body, '$.actions[*]') FROM corrected_records
    )
    WHERE NOT is_start
)
