WITH lives AS (
  SELECT 'all' AS "all", customer_segment, value_segment, activity_segment,
         min(snapshot_date) FILTER (target_churn_60d = 1) OVER client AS churned_at,
         date_diff('month', snapshot_date, coalesce(churned_at, max(snapshot_date) OVER client))
           AS months
  FROM feature_table
  WINDOW client AS (PARTITION BY client_id)
  QUALIFY snapshot_date = min(snapshot_date) OVER client
), members AS (
  SELECT dimension, coalesce(value, 'MISSING') AS segment, months, churned_at
  FROM lives
  UNPIVOT INCLUDE NULLS (
    value FOR dimension IN ("all", customer_segment, value_segment, activity_segment))
), steps AS (
  SELECT dimension, segment, month::INT AS months_since_entry, count(*) AS at_risk,
         count(*) FILTER (month = months AND churned_at IS NOT NULL) AS churned,
         count(*) FILTER (month = months AND churned_at IS NULL) AS censored
  FROM (SELECT *, unnest(range(months + 1)) AS month FROM members)
  GROUP BY dimension, segment, month
)
SELECT *, product(1 - churned / at_risk)
            OVER (PARTITION BY dimension, segment ORDER BY months_since_entry) AS survival
FROM steps
