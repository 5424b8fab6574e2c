WITH payments AS (
  SELECT client_id, snapshot_date,
         count(*) FILTER (ok AND age BETWEEN 1 AND 30) AS n1,
         count(*) FILTER (ok AND age BETWEEN 31 AND 60) AS n0,
         coalesce(sum(amount) FILTER (ok AND age BETWEEN 1 AND 30), 0) AS s1,
         coalesce(sum(amount) FILTER (ok AND age BETWEEN 31 AND 60), 0) AS s0
  FROM aged_transactions
  GROUP BY ALL
), logins AS (
  SELECT client_id, snapshot_date,
         count(*) FILTER (event_type = 'login' AND age BETWEEN 1 AND 30) AS l1,
         count(*) FILTER (event_type = 'login' AND age BETWEEN 31 AND 60) AS l0
  FROM aged_app_events
  GROUP BY ALL
)
SELECT client_id, snapshot_date,
       n1 AS txn_count_last30, n0 AS txn_count_prev30, n1 - n0 AS txn_count_change_30d,
       if(n0 > 0, (n1 - n0) / n0, n1) AS txn_count_change_pct_30d,
       s1::DOUBLE AS txn_sum_last30, s0::DOUBLE AS txn_sum_prev30,
       (s1 - s0)::DOUBLE AS txn_sum_change_30d,
       if(s0 > 0, (s1 - s0)::DOUBLE / s0::DOUBLE, s1::DOUBLE) AS txn_sum_change_pct_30d,
       l1 AS app_login_last30, l0 AS app_login_prev30, l1 - l0 AS app_login_change_30d,
       if(l0 > 0, (l1 - l0) / l0, l1) AS app_login_change_pct_30d
FROM payments
JOIN logins USING (client_id, snapshot_date)
