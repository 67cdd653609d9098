SELECT i.item_id, count(r.user_id) AS n_users, count(CASE WHEN r.rec_rank = 1 THEN 1 END) AS n_first
FROM items i LEFT JOIN (SELECT * FROM recs WHERE rec_rank <= 10) r USING (item_id) GROUP BY i.item_id
