SELECT h.query_id, h.hit_rank, h.item_id,
       EXISTS (
         SELECT 1 FROM edits a
         WHERE a.user_id = h.user_id AND a.item_id = h.item_id AND a.op = 'add' AND a.event_time <= h.asked_at
           AND NOT EXISTS (
             SELECT 1 FROM edits b
             WHERE b.user_id = a.user_id AND b.seq > a.seq AND b.event_time <= h.asked_at
               AND (b.op = 'clear' OR (b.op = 'remove' AND b.item_id = a.item_id)))) AS is_favorite
FROM literal_hits h WHERE h.hit_rank <= h.lim
