SELECT query_norm, count(*) AS n_queries, count(DISTINCT user_id) AS n_users
FROM title_queries_norm q WHERE query_norm IS NOT NULL AND query_norm <> ''
  AND NOT EXISTS (SELECT 1 FROM titled_items i WHERE contains(i.title_lc, q.query_norm))
GROUP BY query_norm
