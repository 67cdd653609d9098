SELECT s.request_id, CAST(count(DISTINCT s.item_id) AS INT) AS n_recs,
       CAST(count(DISTINCT s.item_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM edits a WHERE a.user_id = r.user_id AND a.op = 'add' AND a.item_id = s.item_id
           AND a.event_time > r.requested_at AND a.event_time <= r.requested_at + INTERVAL 24 HOUR)) AS INT) AS n_accepted
FROM served s JOIN rec_requests r USING (request_id) GROUP BY s.request_id
