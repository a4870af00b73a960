-- with: first_inserts, updates
SELECT line.id, dic_code AS source_type_code,
       CASE WHEN edit.msg_id IS NULL THEN dic_name ELSE edit.old ->> 'dic_name' END AS name_then,
       dic_name AS name_now, line.ts
FROM first_inserts line
JOIN base_dic ON dic_code = (line.data ->> 'source_type')
LEFT JOIN updates edit
    ON edit.source_table = 'base_dic' AND list_contains(json_keys(edit.old), 'dic_name')
    AND (edit.data ->> 'dic_code') = dic_code AND edit.ts > line.ts
WHERE line.source_table = 'order_detail'
QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY edit.ts, edit.msg_id) = 1
