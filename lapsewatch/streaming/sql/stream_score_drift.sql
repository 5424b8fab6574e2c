SELECT snapshot_date, rows, avg(churn_score) AS mean_score, psi, status
FROM risk_quintiles
JOIN drift_totals ON feature = 'any_score' AND comparison = snapshot_date::TEXT
GROUP BY ALL
