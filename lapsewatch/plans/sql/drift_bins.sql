-- The bins of every feature, and of the score, in every comparison.
-- 'churn_score' covers the rows of the feature table, 'any_score' all scored rows.
WITH scores AS (
  SELECT * FROM risk_quintiles NATURAL JOIN split_of_date WHERE churn_score IS NOT NULL
), numbers AS (
  SELECT snapshot_date, split, feature, value FROM numeric_cells
  UNION ALL SELECT snapshot_date, split, 'any_score', churn_score FROM scores
  UNION ALL SELECT snapshot_date, split, 'churn_score', churn_score
  FROM scores NATURAL JOIN feature_table
), sorted AS (
  SELECT feature, list(value ORDER BY value) AS v, count(*) - 1 AS top,
         count(DISTINCT value) AS kinds
  FROM numbers
  WHERE split = 'train' AND value IS NOT NULL
  GROUP BY feature
), cuts AS (
  SELECT feature, list_sort(list_distinct([
           v[top * k // 10 + 1]
             + (v[(top * k + 9) // 10 + 1] - v[top * k // 10 + 1]) * (top * k % 10 / 10)
           FOR k IN range(11)]))[2:-2] AS edges
  FROM sorted
  WHERE kinds >= 3 AND len(edges) > 0
), binned AS (
  SELECT snapshot_date, feature, NULL AS category,
         if(value IS NULL, 0, 1 + len([edge FOR edge IN edges IF edge < value])) AS bin,
         CASE WHEN edges IS NULL THEN value WHEN bin > 0 THEN edges[bin] END AS upper_edge
  FROM numbers
  LEFT JOIN cuts USING (feature)
  UNION ALL
  SELECT snapshot_date, feature,
         if(100 * count(*) FILTER (split = 'train')
                    OVER (PARTITION BY feature, coalesce(value, 'MISSING'))
              >= count(*) FILTER (split = 'train') OVER (PARTITION BY feature),
            coalesce(value, 'MISSING'), 'OTHER'), NULL, NULL
  FROM category_cells
), counted AS (
  SELECT comparison, feature, category, bin, upper_edge,
         sum(n * expected::INT) AS expected_rows, sum(n * actual::INT) AS actual_rows
  FROM (SELECT *, count(*) AS n FROM binned GROUP BY ALL)
  JOIN drift_sides USING (snapshot_date)
  GROUP BY ALL
)
SELECT comparison, feature, category,
       coalesce(bin, row_number() OVER (pair ORDER BY upper_edge NULLS LAST))::INT AS bin,
       upper_edge, actual_rows,
       expected_rows / sum(expected_rows) OVER pair AS expected_pct,
       actual_rows / sum(actual_rows) OVER pair AS actual_pct,
       (greatest(actual_pct, 1e-6) - greatest(expected_pct, 1e-6))
         * ln(greatest(actual_pct, 1e-6) / greatest(expected_pct, 1e-6)) AS psi_component,
       feature IN ('days_since_last_txn', 'days_since_last_app_login', 'txn_count_90d',
                   'app_login_count_90d', 'active_products_count', 'complaints_count_90d',
                   'avg_satisfaction_score_90d', 'customer_segment', 'value_segment',
                   'activity_segment') AS monitored,
       starts_with(comparison, 'train') AS by_split
FROM counted
WINDOW pair AS (PARTITION BY comparison, feature)
