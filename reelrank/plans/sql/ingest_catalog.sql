SELECT item_id, title FROM catalog
