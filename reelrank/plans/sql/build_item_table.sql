SELECT item_id, item_index, title, features FROM items
