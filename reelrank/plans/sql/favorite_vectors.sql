SELECT f.user_id, f.item_id, i.item_index, i.features FROM favorites f JOIN items i USING (item_id)
