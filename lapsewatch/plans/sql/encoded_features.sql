WITH numbers AS (
  SELECT client_id, snapshot_date,
         list((coalesce(value, median) - mean) / scale ORDER BY position) AS numeric_values
  FROM numeric_cells
  JOIN numeric_preprocessing USING (feature)
  JOIN feature_profile USING (feature)
  GROUP BY ALL
), slots AS (
  SELECT client_id, snapshot_date, split, target_churn_60d,
         coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
  FROM category_cells c
  LEFT JOIN category_encoding e ON e.feature = c.feature AND coalesce(value = category, is_fill)
  GROUP BY ALL
)
SELECT client_id, snapshot_date, split, target_churn_60d, numeric_values, active_slots
FROM numbers NATURAL JOIN slots
