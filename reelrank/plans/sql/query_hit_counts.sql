SELECT q.query_id, count(i.item_id) AS n_matches, least(count(i.item_id), max(q.lim)) AS n_shown
FROM title_queries_norm q LEFT JOIN titled_items i
  ON q.query_norm IS NOT NULL AND q.query_norm <> '' AND contains(i.title_lc, q.query_norm)
GROUP BY q.query_id
