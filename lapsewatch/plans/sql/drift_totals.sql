-- The index of every feature and comparison in drift_bins.
SELECT comparison, feature, monitored, by_split, sum(actual_rows)::BIGINT AS rows,
       sum(psi_component) AS psi,
       CASE WHEN psi >= 0.25 THEN 'significant_shift' WHEN psi >= 0.10 THEN 'moderate_shift'
            ELSE 'stable' END AS status
FROM drift_bins
GROUP BY 1, 2, 3, 4
HAVING sum(actual_rows) > 0
