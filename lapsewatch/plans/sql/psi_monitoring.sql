SELECT comparison, feature, psi, status FROM drift_totals WHERE monitored AND by_split
UNION ALL
SELECT 'score_' || comparison, feature, psi, status
FROM drift_totals
WHERE feature = 'churn_score' AND by_split AND EXISTS (SELECT 1 FROM score_psi_bins)
