WITH filled AS (
  SELECT client_id, snapshot_date, feature, coalesce(value, median) AS value
  FROM numeric_cells
  JOIN numeric_preprocessing USING (feature)
  WHERE split = 'train'
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 6) END AS correlation,
       coalesce(abs(correlation) >= 0.95, false) AS redundant
FROM filled AS a
JOIN filled AS b USING (client_id, snapshot_date)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
