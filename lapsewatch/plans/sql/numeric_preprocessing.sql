WITH medians AS (
  SELECT feature, median(value) AS median FROM numeric_cells WHERE split = 'train' GROUP BY ALL
)
SELECT feature, count(*) - count(value) AS filled_rows, median,
       avg(coalesce(value, median)) AS mean,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, median))) AS scale
FROM numeric_cells
JOIN medians USING (feature)
WHERE split = 'train' AND median IS NOT NULL
GROUP BY feature, median
