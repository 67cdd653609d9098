SELECT genre, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM finite_ratings JOIN genres USING (item_id) GROUP BY genre
