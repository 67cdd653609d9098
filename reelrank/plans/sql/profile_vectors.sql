SELECT user_id, list(u ORDER BY d) AS profile, CAST(max(n) AS INT) AS n_favorites FROM profile_dims
JOIN (SELECT user_id, count(*) AS n FROM favorites JOIN items USING (item_id) GROUP BY user_id) c USING (user_id)
GROUP BY user_id
