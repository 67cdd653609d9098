SELECT CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INT) AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM clean_ratings WHERE ts > 0 GROUP BY 1
