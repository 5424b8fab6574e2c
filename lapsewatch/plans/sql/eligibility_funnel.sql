WITH grounds AS (
  SELECT snapshot_date, txn_count_90d > 0 AS pays, app_login_count_90d > 0 AS logs_in,
         active_products_count > 0 AS holds
  FROM transaction_volume_features NATURAL JOIN app_features NATURAL JOIN product_features
)
SELECT snapshot_date, count(*) AS registered,
       count(*) FILTER (pays) AS with_transactions,
       count(*) FILTER (logs_in) AS with_logins,
       count(*) FILTER (holds) AS with_products,
       count(*) FILTER (pays OR logs_in OR holds) AS eligible,
       count(*) FILTER (holds AND NOT pays AND NOT logs_in) AS product_only,
       count(*) FILTER (NOT (pays OR logs_in OR holds)) AS excluded
FROM grounds
GROUP BY ALL
