SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN user_id IS NULL THEN 'bad_user' WHEN item_id IS NULL THEN 'bad_item'
              WHEN rating IS NULL OR isnan(rating) THEN 'bad_rating'
              WHEN item_id NOT IN (SELECT item_id FROM catalog_keys) THEN 'unknown_item' ELSE 'ok' END AS reason
  FROM typed_ratings) t GROUP BY reason
