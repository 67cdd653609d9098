SELECT query_id, hit_rank, item_id, item_index FROM literal_hits WHERE hit_rank <= lim
