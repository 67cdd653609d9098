SELECT user_id, item_id, rating FROM clean_ratings
