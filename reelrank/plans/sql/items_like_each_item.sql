SELECT a.item_id, CAST(ROW_NUMBER() OVER (PARTITION BY a.item_id ORDER BY sum(a.x * b.x) DESC, b.item_id) AS INT) AS sim_rank,
       b.item_id AS other_item_id, sum(a.x * b.x) AS score
FROM dims a JOIN dims b ON a.d = b.d AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY sim_rank <= 10
