SELECT user_id, genre, count(*) AS n_ratings, count(*) / max(t.total) AS share, avg(rating) AS mean_rating
FROM finite_ratings JOIN genres USING (item_id)
JOIN (SELECT user_id, count(*) AS total FROM finite_ratings GROUP BY user_id) t USING (user_id)
GROUP BY user_id, genre
