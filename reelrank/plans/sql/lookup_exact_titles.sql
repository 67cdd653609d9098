SELECT q.query_id, list(DISTINCT i.item_index ORDER BY i.item_index) AS item_indexes
FROM title_queries_norm q JOIN titled_items i ON i.title_key = q.query_norm
WHERE q.query_norm IS NOT NULL AND q.query_norm <> '' GROUP BY q.query_id
