SELECT comparison, feature,
       (row_number() OVER (PARTITION BY comparison ORDER BY round(psi, 9) DESC, feature))::INT
         AS drift_rank,
       psi, status
FROM drift_totals
WHERE by_split AND feature NOT IN ('churn_score', 'any_score')
QUALIFY drift_rank <= 15
