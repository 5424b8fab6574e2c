SELECT this.snapshot_date, this.risk_segment AS from_segment,
       coalesce(later.risk_segment, 'unscored') AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY this.snapshot_date, this.risk_segment) AS share
FROM risk_quintiles this
LEFT JOIN risk_quintiles later
  ON later.client_id = this.client_id
 AND later.snapshot_date = this.snapshot_date + INTERVAL 1 MONTH
WHERE this.risk_segment IS NOT NULL
  AND this.snapshot_date < (SELECT max(snapshot_date) FROM model_scores)
GROUP BY 1, 2, 3
