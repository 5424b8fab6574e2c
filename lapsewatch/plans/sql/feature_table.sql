-- All 107 columns of the stored feature table, in stored order.
SELECT client_id, snapshot_date,
       c.* EXCLUDE (client_id, snapshot_date),
       p.* EXCLUDE (client_id, snapshot_date),
       COLUMNS('^txn_(count|sum|avg_amount|max_amount)_\d+d$'),
       successful_txn_rate_90d, failed_txn_count_90d,
       active_txn_days_30d, active_txn_days_90d, days_since_last_txn,
       mix.* EXCLUDE (client_id, snapshot_date, successful_txn_rate_90d, failed_txn_count_90d),
       COLUMNS('^txn_(count|sum)_(last|prev|change)'),
       a.* EXCLUDE (client_id, snapshot_date),
       COLUMNS('^app_login_(last|prev|change)'),
       s.* EXCLUDE (client_id, snapshot_date),
       m.* EXCLUDE (client_id, snapshot_date),
       v.* EXCLUDE (client_id, snapshot_date),
       l.* EXCLUDE (client_id, snapshot_date),
       b.* EXCLUDE (client_id, snapshot_date)
FROM client_snapshots c
NATURAL JOIN product_features p
NATURAL JOIN transaction_volume_features
NATURAL JOIN transaction_mix_features mix
NATURAL JOIN activity_trend_features
NATURAL JOIN app_features a
NATURAL JOIN support_features s
NATURAL JOIN marketing_features m
NATURAL JOIN value_features v
NATURAL JOIN churn_labels l
NATURAL JOIN behavior_segments b
WHERE txn_count_90d + app_login_count_90d + active_products_count > 0
