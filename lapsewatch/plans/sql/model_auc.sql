-- ROC-AUC by the rank-sum formula, with tied rows sharing their mean rank.
WITH ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
         avg(y) OVER (PARTITION BY model, split ORDER BY score DESC) AS precision
  FROM scores_by_model
  WINDOW rising AS (PARTITION BY model, split ORDER BY score)
)
SELECT model, split, count(*) AS rows, avg(y) AS base_churn_rate, avg(score) AS mean_score,
       if(min(y) = max(y), 'NaN'::DOUBLE,
          (avg(mean_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / sum(1 - y)) AS roc_auc,
       if(min(y) = max(y), 'NaN'::DOUBLE, avg(precision) FILTER (y = 1)) AS pr_auc
FROM ranked
GROUP BY ALL
