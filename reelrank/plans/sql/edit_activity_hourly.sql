SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, op,
       count(*) AS n_edits, count(DISTINCT user_id) AS n_users FROM edits GROUP BY 1, 2
