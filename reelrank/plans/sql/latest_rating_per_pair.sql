SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, to_timestamp(max(ts)) AS rated_at, count(*) AS n_ratings
FROM clean_ratings WHERE ts IS NOT NULL GROUP BY user_id, item_id
