WITH scores AS (
  SELECT DISTINCT client_id, snapshot_date, nullif(score_champion, 'NaN') AS churn_score
  FROM model_scores
), ranked AS (
  SELECT *, count(churn_score) OVER () AS n,
         row_number() OVER (ORDER BY churn_score NULLS LAST, client_id, snapshot_date) AS r
  FROM scores
)
SELECT client_id, snapshot_date, churn_score,
       if(churn_score IS NULL, NULL, ['very_low', 'low', 'medium', 'high', 'very_high'][
         greatest(ceil(5 * (r - 1) / greatest(n - 1, 1)), 1)::INT]) AS risk_segment
FROM ranked
