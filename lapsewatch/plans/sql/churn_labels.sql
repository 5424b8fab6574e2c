SELECT s.client_id, snapshot_date,
       count(*) FILTER (kind = 'payment') AS future_txn_count_60d,
       count(*) FILTER (kind = 'login') AS future_app_login_count_60d,
       count(*) FILTER (kind = 'opening') AS future_product_open_count_60d,
       (count(kind) = 0)::INT AS target_churn_60d
FROM client_snapshots s
LEFT JOIN activity_rows a ON a.client_id = s.client_id AND day - snapshot_date BETWEEN 1 AND 60
GROUP BY ALL
