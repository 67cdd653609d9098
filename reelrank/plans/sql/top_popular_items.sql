SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, item_id) AS INT) AS pop_rank, item_id, c.title, n AS n_ratings
FROM (SELECT item_id, count(*) AS n FROM clean_ratings GROUP BY item_id) r LEFT JOIN catalog c USING (item_id)
QUALIFY pop_rank <= 100
