SELECT f.user_id, count(*) AS n_favorites, count(i.item_id) AS n_usable, count(*) - count(i.item_id) AS n_unusable,
       count(i.item_id) = 0 AS no_profile
FROM favorites f LEFT JOIN items i USING (item_id) GROUP BY f.user_id
