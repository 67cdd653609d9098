SELECT
  (SELECT count(*) FROM catalog_keys) AS n_catalog,
  (SELECT count(*) FROM catalog_keys WHERE item_id IN (SELECT item_id FROM clean_ratings)) AS n_rated,
  (SELECT count(*) FROM catalog_keys WHERE item_id IN (SELECT item_id FROM good_vectors)) AS n_with_vector,
  (SELECT count(*) FROM catalog c WHERE item_id IS NOT NULL AND title IS NOT NULL AND item_id IN (SELECT item_id FROM good_vectors)) AS n_searchable,
  (SELECT count(DISTINCT id) FROM movie_vectors WHERE id NOT IN (SELECT CAST(item_id AS BIGINT) FROM catalog_keys)) AS n_vectors_orphan
