SELECT f.user_id, CAST(ROW_NUMBER() OVER (PARTITION BY f.user_id ORDER BY f.added_seq) AS INT) AS position, f.item_id,
       CASE WHEN i.item_id IS NULL THEN '' ELSE i.title END AS display_title
FROM favorites f LEFT JOIN items i USING (item_id)
