WITH items (check_name, item, item_count, rate) AS (
  SELECT 'summary', 'unique_clients', count(DISTINCT client_id), NULL::DOUBLE FROM feature_table
  UNION ALL
  SELECT 'duplicates', 'unique_client_snapshots', count(DISTINCT (client_id, snapshot_date)), NULL
  FROM feature_table
  UNION ALL
  SELECT 'duplicates', 'duplicate_rows', count(*) - count(DISTINCT (client_id, snapshot_date)), NULL
  FROM feature_table
  UNION ALL
  SELECT 'target', target_churn_60d::TEXT, count(*), count(*) / (SELECT count(*) FROM feature_table)
  FROM feature_table GROUP BY target_churn_60d
  UNION ALL
  SELECT feature, coalesce(value, 'MISSING'), count(*), avg(target_churn_60d)
  FROM category_cells WHERE feature IN ('customer_segment', 'activity_segment') GROUP BY ALL
  UNION ALL
  SELECT 'snapshot_date', snapshot_date::TEXT, count(*), avg(target_churn_60d)
  FROM feature_table GROUP BY ALL
  UNION ALL
  SELECT 'nulls', name, nulls, NULL
  FROM (
    SELECT count(*) - count(COLUMNS([
      'client_id', 'snapshot_date', 'target_churn_60d',
      'txn_count_90d', 'app_login_count_90d', 'active_products_count']))
    FROM feature_table
  ) UNPIVOT (nulls FOR name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'age', 'invalid_age_rows', count(*), NULL
  FROM feature_table WHERE client_age NOT BETWEEN 18 AND 90
)
SELECT 'summary' AS check_name, 'rows' AS item, count(*) AS item_count,
       avg(target_churn_60d) AS rate,
       min(snapshot_date) AS min_snapshot_date, max(snapshot_date) AS max_snapshot_date
FROM feature_table
UNION ALL BY NAME
SELECT * FROM items
