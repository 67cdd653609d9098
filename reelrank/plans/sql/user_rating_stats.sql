SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       to_timestamp(min(CASE WHEN ts > 0 THEN ts END)) AS first_at, to_timestamp(max(CASE WHEN ts > 0 THEN ts END)) AS last_at
FROM finite_ratings GROUP BY user_id
