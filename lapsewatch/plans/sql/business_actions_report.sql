SELECT business_segment, recommended_action, count(*) AS customers,
       avg(target_churn_60d) AS actual_churn_rate, avg(churn_score) AS avg_churn_score,
       avg(net_value_3m) AS avg_net_value_3m
FROM customer_segmentation
GROUP BY ALL
