SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating FROM finite_ratings GROUP BY item_id
