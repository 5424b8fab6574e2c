WITH past AS (
  SELECT client_id, snapshot_date, amount, if(ok AND age > 0, age, NULL) AS days
  FROM aged_transactions
)
SELECT client_id, snapshot_date,
       count(*) FILTER (days <= 30) AS txn_count_30d,
       count(*) FILTER (days <= 60) AS txn_count_60d,
       count(*) FILTER (days <= 90) AS txn_count_90d,
       count(*) FILTER (days <= 180) AS txn_count_180d,
       coalesce(sum(amount) FILTER (days <= 30), 0)::DOUBLE AS txn_sum_30d,
       coalesce(sum(amount) FILTER (days <= 60), 0)::DOUBLE AS txn_sum_60d,
       coalesce(sum(amount) FILTER (days <= 90), 0)::DOUBLE AS txn_sum_90d,
       coalesce(sum(amount) FILTER (days <= 180), 0)::DOUBLE AS txn_sum_180d,
       avg(amount) FILTER (days <= 30) AS txn_avg_amount_30d,
       avg(amount) FILTER (days <= 90) AS txn_avg_amount_90d,
       (max(amount) FILTER (days <= 90))::DOUBLE AS txn_max_amount_90d,
       count(DISTINCT days) FILTER (days <= 30) AS active_txn_days_30d,
       count(DISTINCT days) FILTER (days <= 90) AS active_txn_days_90d,
       min(days)::INT AS days_since_last_txn
FROM past
GROUP BY ALL
