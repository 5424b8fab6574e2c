-- The factor is the sum of the normal quantiles for 5% significance and 80% power.
SELECT business_segment, count(*) FILTER (is_latest) AS clients,
       1 - avg(target_churn_60d) AS retention_rate,
       2.801585218112968 * sqrt(retention_rate * (1 - retention_rate)
         * (1 / nullif(floor(clients / 2), 0) + 1 / ceil(clients / 2))) AS detectable_uplift
FROM (
  SELECT *, snapshot_date = max(snapshot_date) OVER (PARTITION BY client_id) AS is_latest
  FROM customer_segmentation
)
WHERE business_segment != 'standard_monitoring'
GROUP BY business_segment
HAVING clients > 0
