-- The keys and the numeric features, as doubles.
SELECT client_id, snapshot_date, COLUMNS(* EXCLUDE (
         client_id, snapshot_date, gender, region, city_type, income_group, employment_type,
         customer_segment, digital_adoption_level, value_segment, future_txn_count_60d,
         future_app_login_count_60d, future_product_open_count_60d, target_churn_60d,
         activity_segment, complaint_segment, digital_segment))::DOUBLE
FROM feature_table
