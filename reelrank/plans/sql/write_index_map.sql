SELECT item_id, item_index, title FROM items
