WITH past AS (
  SELECT s.client_id, snapshot_date, date_diff('month', v.month, snapshot_date) AS months,
         v.* EXCLUDE (client_id)
  FROM client_snapshots s
  LEFT JOIN customer_value_monthly v ON v.client_id = s.client_id AND v.month < snapshot_date
), sums AS (
  SELECT client_id, snapshot_date,
         coalesce(sum(estimated_revenue) FILTER (months <= 3), 0)::DOUBLE AS estimated_revenue_3m,
         coalesce(sum(estimated_revenue) FILTER (months <= 6), 0)::DOUBLE AS estimated_revenue_6m,
         coalesce(sum(estimated_cost) FILTER (months <= 3), 0)::DOUBLE AS estimated_cost_3m,
         coalesce(sum(net_value) FILTER (months <= 3), 0)::DOUBLE AS net_value_3m,
         coalesce(avg(balance_avg) FILTER (months <= 3), 0) AS avg_balance_3m,
         coalesce(avg(balance_avg) FILTER (months <= 6), 0) AS avg_balance_6m
  FROM past
  GROUP BY ALL
)
SELECT *, CASE WHEN net_value_3m < 5000 THEN 'low_value'
               WHEN net_value_3m < 15000 THEN 'medium_value'
               WHEN net_value_3m < 35000 THEN 'high_value'
               ELSE 'premium_value' END AS value_segment
FROM sums
