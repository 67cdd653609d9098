SELECT seq, user_id, op, item_id, event_time,
  CASE WHEN op = 'clear' THEN NULL
       WHEN op IN ('add', 'remove') AND item_id IS NULL THEN 'null_item'
       WHEN item_id IS NULL OR item_id NOT IN (SELECT item_id FROM catalog_keys) THEN 'unknown_item'
  END AS reason
FROM edits
