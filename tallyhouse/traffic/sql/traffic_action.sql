-- with: record_elements
SELECT msg_id, pos, fields['mid'] AS mid, fields['uid'] AS uid, is_new, fields['page_id'] AS page_id,
       fields['action_id'] AS action_id, fields['item'] AS item, fields['item_type'] AS item_type, ts
FROM record_elements
WHERE member = 'actions'
