SELECT comparison, feature, category AS bin, expected_pct, actual_pct, psi_component
FROM drift_bins
WHERE monitored AND by_split AND category IS NOT NULL
