SELECT item_id, count(*) AS n_users, item_id IN (SELECT item_id FROM catalog_keys) AS in_catalog
FROM favorites GROUP BY item_id
