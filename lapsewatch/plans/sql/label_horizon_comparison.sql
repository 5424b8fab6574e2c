WITH judged AS (
  SELECT m.client_id, snapshot_date, horizon_days,
         count(*) FILTER (day <= snapshot_date + horizon_days) = 0 AS churned,
         count(*) FILTER (day > snapshot_date + horizon_days) > 0 AS seen_later
  FROM (SELECT client_id, snapshot_date, unnest([30, 60, 90]) AS horizon_days FROM feature_table) m
  LEFT JOIN activity_rows a ON a.client_id = m.client_id AND day > snapshot_date
  GROUP BY ALL
)
SELECT snapshot_date, horizon_days, count(*) AS rows_count, count(*) FILTER (churned) AS churners,
       avg(churned::INT) AS churn_rate, count(*) FILTER (churned AND seen_later) AS returned
FROM judged
GROUP BY ALL
