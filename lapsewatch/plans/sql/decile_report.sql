WITH ranked AS (
  SELECT *, count(*) OVER whole AS n, sum(y) OVER whole AS all_churners,
         row_number() OVER (whole ORDER BY score, client_id, snapshot_date) AS r
  FROM scores_by_model
  WINDOW whole AS (PARTITION BY model, split)
)
SELECT model, split,
       'D' || greatest(ceil(10 * (r - 1) / greatest(n - 1, 1)), 1)::INT AS risk_decile,
       count(*) AS customers, sum(y)::BIGINT AS churners, avg(y) AS churn_rate,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS avg_score,
       sum(y) / greatest(max(all_churners), 1) AS churners_captured_share,
       avg(y) * max(n) / greatest(max(all_churners), 1) AS lift
FROM ranked
GROUP BY ALL
