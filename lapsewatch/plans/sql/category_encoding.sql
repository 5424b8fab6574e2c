WITH fills AS (
  SELECT feature, value AS fill
  FROM category_cells
  WHERE split = 'train' AND value IS NOT NULL
  GROUP BY feature, value
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
)
SELECT feature, coalesce(value, fill) AS category, count(*) AS train_rows,
       bool_or(coalesce(value, fill) = fill) AS is_fill,
       if(train_rows >= 20, 'cat__' || feature || '_' || category, 'rare__' || feature) AS slot
FROM category_cells
JOIN fills USING (feature)
WHERE split = 'train'
GROUP BY 1, 2
