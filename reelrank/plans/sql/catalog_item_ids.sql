SELECT item_id, count(*) AS n_rows FROM typed_catalog WHERE item_id IS NOT NULL GROUP BY item_id
