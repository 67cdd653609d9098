SELECT user_id, item_id, min(seq) AS added_seq FROM edits a
WHERE op = 'add' AND item_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT EXISTS (
  SELECT 1 FROM edits b WHERE b.user_id = a.user_id AND b.seq > a.seq AND b.event_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND (b.op = 'clear' OR (b.op = 'remove' AND b.item_id = a.item_id)))
GROUP BY user_id, item_id
