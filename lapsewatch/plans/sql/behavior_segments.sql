SELECT client_id, snapshot_date,
       CASE WHEN greatest(txn_count_90d, app_login_count_90d) = 0 THEN 'inactive_recently'
            WHEN 2 * txn_count_last30 < txn_count_prev30 THEN 'activity_drop'
            WHEN 2 * app_login_last30 < app_login_prev30 THEN 'activity_drop'
            WHEN app_login_count_90d >= 15 THEN 'digital_active'
            WHEN txn_count_90d >= 15 THEN 'transaction_active'
            ELSE 'moderate_activity' END AS activity_segment,
       if(complaints_count_90d > 0 OR avg_satisfaction_score_90d <= 2,
          'complaint_risk', 'no_recent_complaints') AS complaint_segment,
       CASE WHEN digital_adoption_level = 'high' AND app_login_count_90d >= 15
              THEN 'digital_power_user'
            WHEN digital_adoption_level = 'low' OR app_login_count_90d = 0
              THEN 'low_digital_engagement'
            ELSE 'medium_digital_engagement' END AS digital_segment
FROM client_snapshots
NATURAL JOIN transaction_volume_features
NATURAL JOIN app_features
NATURAL JOIN activity_trend_features
NATURAL JOIN support_features
