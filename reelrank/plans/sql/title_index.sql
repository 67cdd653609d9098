SELECT title_key, list(item_index ORDER BY item_index) AS item_indexes, CAST(count(*) AS INT) AS n_items
FROM titled_items GROUP BY title_key
