SELECT client_id, snapshot_date, coalesce(m.region, 'MISSING') AS region,
       (row_number() OVER (PARTITION BY snapshot_date, coalesce(m.region, 'MISSING')
                           ORDER BY churn_score * net_value_3m DESC, client_id))::INT AS call_rank,
       churn_score, net_value_3m, churn_score * net_value_3m AS value_at_risk
FROM risk_quintiles NATURAL JOIN feature_table m
WHERE risk_segment IN ('high', 'very_high') AND net_value_3m >= 15000
QUALIFY call_rank <= 10
