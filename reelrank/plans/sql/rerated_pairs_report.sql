SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values, min(rating) AS min_rating, max(rating) AS max_rating
FROM clean_ratings GROUP BY user_id, item_id HAVING count(DISTINCT rating) >= 2
