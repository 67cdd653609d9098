SELECT reason, sum(n_rows) AS n_rows, sum(n_ids) AS n_ids FROM (
  SELECT CASE WHEN count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) > 1 THEN 'conflict'
              WHEN max(title) IS NULL OR regexp_replace(max(title), '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN 'null_title'
              ELSE 'ok' END AS reason,
         count(*) AS n_rows, 1 AS n_ids
  FROM typed_catalog WHERE item_id IS NOT NULL GROUP BY item_id
  UNION ALL
  SELECT 'bad_id', count(*), 0 FROM typed_catalog WHERE item_id IS NULL HAVING count(*) > 0) t
GROUP BY reason
