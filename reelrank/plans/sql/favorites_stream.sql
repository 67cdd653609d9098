SELECT user_id, item_id FROM favorites
