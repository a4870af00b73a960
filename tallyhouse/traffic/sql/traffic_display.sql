-- with: record_elements
SELECT msg_id, pos, fields['mid'] AS mid, fields['uid'] AS uid, is_new, fields['page_id'] AS page_id,
       fields['display_type'] AS display_type, fields['item'] AS item, fields['item_type'] AS item_type,
       fields['pos_id'] AS pos_id, ts
FROM record_elements
WHERE member = 'displays'
