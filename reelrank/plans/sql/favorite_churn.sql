SELECT e.user_id, count(*) FILTER (WHERE op = 'add') AS n_add, count(*) FILTER (WHERE op = 'remove') AS n_remove,
       count(*) FILTER (WHERE op = 'clear') AS n_clear, min(event_time) AS first_edit, max(event_time) AS last_edit,
       coalesce(max(f.n), 0) AS final_size
FROM edits e LEFT JOIN (SELECT user_id, count(*) AS n FROM favorites GROUP BY user_id) f USING (user_id)
GROUP BY e.user_id
