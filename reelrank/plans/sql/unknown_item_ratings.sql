SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM complete_ratings
WHERE item_id NOT IN (SELECT item_id FROM catalog_keys) GROUP BY item_id
