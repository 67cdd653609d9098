SELECT e.item_id, CASE WHEN i.item_id IS NULL THEN '' ELSE i.title END AS display_title
FROM (SELECT DISTINCT item_id FROM favorite_edits WHERE item_id IS NOT NULL) e LEFT JOIN items i USING (item_id)
