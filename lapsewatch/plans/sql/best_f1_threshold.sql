WITH candidates AS (
  SELECT model, threshold, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY model)) AS valid_f1
  FROM roc_pr_curves
  WHERE split = 'valid'
), best AS (
  SELECT DISTINCT ON (model) * FROM candidates ORDER BY valid_f1 DESC, threshold DESC
)
SELECT b.model, threshold, valid_f1, count(*) FILTER (score >= threshold) AS test_selected,
       coalesce(avg(y) FILTER (score >= threshold), 0) AS test_precision,
       coalesce(avg((score >= threshold)::INT) FILTER (y = 1), 0) AS test_recall,
       2 * count(*) FILTER (score >= threshold AND y = 1)
         / greatest(test_selected + count(*) FILTER (y = 1), 1) AS test_f1
FROM best b
LEFT JOIN scores_by_model s ON s.model = b.model AND split = 'test'
GROUP BY 1, 2, 3
