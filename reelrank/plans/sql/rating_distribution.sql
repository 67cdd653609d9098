SELECT rating, count(*) AS n_ratings, rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AS on_scale
FROM clean_ratings GROUP BY rating
