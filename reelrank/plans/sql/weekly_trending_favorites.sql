SELECT week_start, CAST(trend_rank AS INT) AS trend_rank, item_id, i.title, n_users FROM (
  SELECT CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week_start, item_id, count(DISTINCT user_id) AS n_users,
         ROW_NUMBER() OVER (PARTITION BY CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) ORDER BY count(DISTINCT user_id) DESC, item_id) AS trend_rank
  FROM edits WHERE op = 'add' AND item_id IS NOT NULL GROUP BY 1, 2) w
LEFT JOIN items i USING (item_id) WHERE trend_rank <= 10
