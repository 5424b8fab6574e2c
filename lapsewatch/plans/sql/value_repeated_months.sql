SELECT client_id, date_trunc('month', month)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT [estimated_revenue, estimated_cost, net_value, balance_avg]) AS versions,
       if(versions = 1, 'repeated', 'restated') AS finding,
       sum(net_value)::DECIMAL(26, 2) AS net_value_total,
       min(net_value) AS net_value_min, max(net_value) AS net_value_max
FROM customer_value_monthly
GROUP BY 1, 2
HAVING count(*) > 1
