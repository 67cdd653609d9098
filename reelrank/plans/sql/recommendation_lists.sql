SELECT user_id, list({'rec_rank': rec_rank, 'item_id': item_id, 'title': title, 'score': score} ORDER BY rec_rank) AS recs
FROM recs JOIN items USING (item_id) WHERE rec_rank <= 10 GROUP BY user_id
