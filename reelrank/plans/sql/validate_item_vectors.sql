SELECT id, reason, CAST(len(features) AS INT) AS n_values FROM (
  SELECT id, features,
    CASE WHEN len(features) <> 10 THEN 'wrong_length'
         WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
         WHEN len(list_filter(features, lambda x: x < 0)) > 0 THEN 'negative'
         WHEN id NOT BETWEEN -2147483648 AND 2147483647 OR CAST(id AS INTEGER) NOT IN (SELECT item_id FROM catalog_keys) THEN 'not_in_catalog'
    END AS reason FROM movie_vectors) v WHERE reason IS NOT NULL
