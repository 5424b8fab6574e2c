WITH sliced AS (
  SELECT model, score, y, unnest(['snapshot_date', 'customer_segment', 'region']) AS dimension,
         unnest([snapshot_date::TEXT, coalesce(customer_segment, 'MISSING'),
                 coalesce(region, 'MISSING')]) AS slice_value
  FROM scores_by_model
  LEFT JOIN bank_clients USING (client_id)
), ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
  FROM sliced
  WINDOW rising AS (PARTITION BY model, dimension, slice_value ORDER BY score)
)
SELECT model, dimension, slice_value, count(*) AS rows, avg(y) AS churn_rate,
       avg(score) AS mean_score,
       if(min(y) = max(y), 'NaN'::DOUBLE,
          (avg(mean_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / sum(1 - y)) AS roc_auc
FROM ranked
GROUP BY ALL
