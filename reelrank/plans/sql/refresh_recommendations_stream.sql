SELECT user_id, rec_rank, item_id, score FROM recs WHERE rec_rank <= 10
