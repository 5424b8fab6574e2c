SELECT comparison::DATE AS snapshot_date, feature, rows, psi, status
FROM drift_totals
WHERE monitored AND NOT by_split
