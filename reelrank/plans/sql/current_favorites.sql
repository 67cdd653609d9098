SELECT user_id, item_id, added_seq FROM favorites
