SELECT feature AS dimension, coalesce(value, 'MISSING') AS segment, count(*) AS rows_count,
       count(DISTINCT client_id) AS unique_clients, sum(target_churn_60d)::BIGINT AS churners,
       avg(target_churn_60d) AS churn_rate,
       churn_rate / (SELECT nullif(avg(target_churn_60d), 0) FROM feature_table) AS lift
FROM category_cells
GROUP BY 1, 2
