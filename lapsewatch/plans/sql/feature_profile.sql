WITH cells AS (
  SELECT feature, 'numeric' AS feature_type, split, value IS NULL AS is_null FROM numeric_cells
  UNION ALL SELECT feature, 'categorical', split, value IS NULL FROM category_cells
), stored_order AS (
  SELECT list(name) AS names
  FROM (SELECT count(COLUMNS(*)) FROM feature_table) UNPIVOT (n FOR name IN (COLUMNS(*)))
)
SELECT feature,
       (row_number() OVER (ORDER BY feature_type DESC,
          list_position((SELECT names FROM stored_order), feature)))::INT AS position,
       feature_type,
       count(*) FILTER (is_null AND split = 'train') AS train_nulls,
       count(*) FILTER (is_null AND split = 'valid') AS valid_nulls,
       count(*) FILTER (is_null AND split = 'test') AS test_nulls
FROM cells
GROUP BY feature, feature_type
