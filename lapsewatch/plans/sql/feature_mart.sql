SELECT client_id, snapshot_date, gender, region, city_type, income_group, employment_type,
       customer_segment, digital_adoption_level, estimated_monthly_income, value_segment,
       COLUMNS('^future_'), target_churn_60d, activity_segment, complaint_segment, digital_segment,
       numeric_features
FROM feature_table
NATURAL JOIN (
  SELECT client_id, snapshot_date,
         list_value(*COLUMNS(* EXCLUDE (client_id, snapshot_date))) AS numeric_features
  FROM numeric_columns
)
