WITH segmented AS (
  SELECT client_id, snapshot_date, o.target_churn_60d, churn_score,
         customer_segment, value_segment, activity_segment, digital_segment, complaint_segment,
         estimated_monthly_income, net_value_3m, active_products_count, txn_count_90d,
         app_login_count_90d, complaints_count_90d, avg_satisfaction_score_90d,
         app_login_change_pct_30d, days_since_last_app_login, risk_segment,
         CASE WHEN coalesce(risk_segment, '') NOT LIKE '%high' THEN 'standard_monitoring'
              WHEN net_value_3m >= 15000 THEN 'high_value_high_risk'
              WHEN complaint_segment = 'complaint_risk' THEN 'complaint_driven_churn'
              WHEN 2 * app_login_last30 < app_login_prev30 THEN 'digital_drop_off'
              WHEN days_since_last_app_login > 45 THEN 'digital_drop_off'
              WHEN active_products_count <= 1 THEN 'low_product_engagement'
              WHEN net_value_3m < 5000 THEN 'low_value_high_risk'
              ELSE 'standard_monitoring' END AS business_segment
  FROM risk_quintiles
  JOIN scored_outcomes o USING (client_id, snapshot_date)
  LEFT JOIN feature_table USING (client_id, snapshot_date)
)
SELECT *
FROM segmented
-- The action of each business segment.
JOIN (VALUES
  ('high_value_high_risk', 'Personal manager call with tailored retention offer'),
  ('complaint_driven_churn', 'Service recovery and priority support follow-up'),
  ('digital_drop_off', 'Push campaign with cashback for app activity'),
  ('low_product_engagement', 'Automated cross-sell / product education campaign'),
  ('low_value_high_risk', 'Low-cost automated SMS or push retention campaign'),
  ('standard_monitoring', 'No immediate retention action')
) actions(business_segment, recommended_action) USING (business_segment)
