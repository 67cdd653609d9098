SELECT request_id, rec_rank, item_id, score FROM served
