-- Typed and cleaned views of the raw tables, in DuckDB SQL.  Each query's
-- reference SQL is appended to this prefix.
WITH typed_catalog AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(movieId, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS item_id,
         title, genres
  FROM movie_catalog
), catalog AS (
  SELECT item_id, min(title) AS title FROM typed_catalog GROUP BY item_id
), catalog_keys AS (
  SELECT DISTINCT item_id FROM typed_catalog WHERE item_id IS NOT NULL
), typed_ratings AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(userId, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS user_id,
         TRY_CAST(NULLIF(regexp_extract(movieId, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS item_id,
         CASE WHEN regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:infinity|inf|nan))$')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
         CAST(TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS BIGINT) AS ts
  FROM movie_ratings
), complete_ratings AS (
  SELECT * FROM typed_ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), clean_ratings AS (
  SELECT * FROM complete_ratings WHERE item_id IN (SELECT item_id FROM catalog_keys)
), good_vectors AS (
  SELECT CAST(id AS INTEGER) AS item_id, features FROM movie_vectors
  WHERE len(features) = 10
    AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND id BETWEEN -2147483648 AND 2147483647
), items AS (
  SELECT item_id, CAST(ROW_NUMBER() OVER (ORDER BY item_id) - 1 AS BIGINT) AS item_index, title, features
  FROM catalog JOIN good_vectors USING (item_id)
  WHERE item_id IS NOT NULL
), edits AS (
  SELECT DISTINCT seq, user_id, op, item_id, event_time FROM favorite_edits
), favorites AS (
  SELECT user_id, item_id, min(seq) AS added_seq FROM edits a
  WHERE op = 'add' AND item_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM edits b
    WHERE b.user_id = a.user_id AND b.seq > a.seq
      AND (b.op = 'clear' OR (b.op = 'remove' AND b.item_id = a.item_id)))
  GROUP BY user_id, item_id
), dims AS (
  SELECT item_id, generate_subscripts(features, 1) AS d, CAST(unnest(features) AS DOUBLE) AS x FROM items
), profile_dims AS (
  SELECT user_id, d, avg(x) AS u FROM favorites JOIN dims USING (item_id) GROUP BY user_id, d
), recs AS (
  SELECT user_id, item_id, score,
         CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS rec_rank
  FROM (SELECT user_id, item_id, sum(u * x) AS score FROM profile_dims JOIN dims USING (d) GROUP BY user_id, item_id) s
  WHERE NOT EXISTS (SELECT 1 FROM favorites f WHERE f.user_id = s.user_id AND f.item_id = s.item_id)
), title_queries_norm AS (
  SELECT query_id, user_id, query, asked_at, coalesce(max_results, 10) AS lim,
         lower(regexp_replace(query, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS query_norm
  FROM title_queries
), titled_items AS (
  SELECT item_id, item_index, title, lower(title) AS title_lc,
         lower(regexp_replace(title, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS title_key
  FROM items WHERE title IS NOT NULL
), literal_hits AS (
  SELECT q.query_id, q.user_id, q.asked_at, i.item_id, i.item_index, i.title,
         CAST(ROW_NUMBER() OVER (PARTITION BY q.query_id ORDER BY i.item_index) AS INT) AS hit_rank, q.lim
  FROM title_queries_norm q JOIN titled_items i ON contains(i.title_lc, q.query_norm)
  WHERE q.query_norm IS NOT NULL AND q.query_norm <> ''
), request_favorites AS (
  SELECT r.request_id, a.user_id, a.item_id, min(a.seq) AS added_seq
  FROM rec_requests r JOIN edits a
    ON a.user_id = r.user_id AND a.event_time <= r.requested_at AND a.op = 'add' AND a.item_id IS NOT NULL
  WHERE NOT EXISTS (
    SELECT 1 FROM edits b
    WHERE b.user_id = a.user_id AND b.seq > a.seq AND b.event_time <= r.requested_at
      AND (b.op = 'clear' OR (b.op = 'remove' AND b.item_id = a.item_id)))
  GROUP BY r.request_id, a.user_id, a.item_id
), request_profile_dims AS (
  SELECT request_id, d, avg(x) AS u FROM request_favorites JOIN dims USING (item_id) GROUP BY request_id, d
), request_recs AS (
  SELECT s.request_id, s.item_id, s.score,
         CAST(ROW_NUMBER() OVER (PARTITION BY s.request_id ORDER BY s.score DESC, s.item_id) AS INT) AS rec_rank
  FROM (SELECT request_id, item_id, sum(u * x) AS score FROM request_profile_dims JOIN dims USING (d)
        GROUP BY request_id, item_id) s
  WHERE NOT EXISTS (SELECT 1 FROM request_favorites f WHERE f.request_id = s.request_id AND f.item_id = s.item_id)
), served AS (
  SELECT rr.request_id, rr.rec_rank, rr.item_id, rr.score
  FROM request_recs rr JOIN rec_requests r USING (request_id)
  WHERE rr.rec_rank <= coalesce(r.top_n, 10)
), genres AS (
  SELECT DISTINCT item_id, g AS genre FROM (
    SELECT item_id, regexp_replace(unnest(string_split(genres, '|')), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS g
    FROM typed_catalog WHERE item_id IS NOT NULL AND genres IS NOT NULL) t
  WHERE g <> '' AND g <> '(no genres listed)'
), finite_ratings AS (
  SELECT * FROM clean_ratings WHERE NOT isinf(rating)
)
