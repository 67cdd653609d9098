SELECT user_id, rec_rank, item_id, title, score
FROM recs JOIN items USING (item_id)
WHERE rec_rank <= 10
