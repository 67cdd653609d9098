, bounds AS (
  SELECT min(CAST(timezone('UTC', event_time) AS DATE)) AS lo, max(CAST(timezone('UTC', event_time) AS DATE)) AS hi FROM edits
), calendar AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), held AS (
  SELECT c.day, a.user_id, a.item_id
  FROM calendar c JOIN edits a
    ON a.op = 'add' AND a.item_id IS NOT NULL AND timezone('UTC', a.event_time) < c.day + INTERVAL 1 DAY
  WHERE NOT EXISTS (
    SELECT 1 FROM edits b
    WHERE b.user_id = a.user_id AND b.seq > a.seq AND timezone('UTC', b.event_time) < c.day + INTERVAL 1 DAY
      AND (b.op = 'clear' OR (b.op = 'remove' AND b.item_id = a.item_id)))
  GROUP BY c.day, a.user_id, a.item_id
)
SELECT c.day,
       (SELECT count(DISTINCT user_id) FROM held h WHERE h.day = c.day) AS n_users,
       (SELECT count(*) FROM held h WHERE h.day = c.day) AS n_favorites,
       (SELECT count(*) FROM edits e WHERE CAST(timezone('UTC', e.event_time) AS DATE) = c.day) AS n_edits
FROM calendar c
