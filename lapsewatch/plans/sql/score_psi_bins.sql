SELECT 'score_' || comparison AS comparison, feature, bin, upper_edge,
       expected_pct, actual_pct, psi_component
FROM drift_bins
WHERE feature = 'churn_score' AND by_split AND 3 = (
  SELECT count(DISTINCT split)
  FROM risk_quintiles NATURAL JOIN feature_table NATURAL JOIN split_of_date
  WHERE churn_score IS NOT NULL)
