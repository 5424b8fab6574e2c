SELECT risk_segment, count(*) AS customers, avg(target_churn_60d) AS actual_churn_rate,
       avg(churn_score) AS avg_churn_score, avg(estimated_monthly_income) AS avg_estimated_income,
       avg(net_value_3m) AS avg_net_value_3m,
       avg(active_products_count) AS avg_active_products_count,
       avg(txn_count_90d) AS avg_txn_count_90d, avg(app_login_count_90d) AS avg_app_login_count_90d,
       avg(if(complaints_count_90d > 0, 1, 0)) AS complaint_rate
FROM customer_segmentation
WHERE risk_segment IS NOT NULL
GROUP BY ALL
