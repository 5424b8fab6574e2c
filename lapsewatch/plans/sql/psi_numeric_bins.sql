SELECT comparison, feature, bin, upper_edge, expected_pct, actual_pct, psi_component
FROM drift_bins
WHERE monitored AND by_split AND category IS NULL
