-- One row per feature row and categorical feature.
SELECT client_id, snapshot_date, split, target_churn_60d, feature, value
FROM (SELECT * FROM feature_table NATURAL JOIN split_of_date)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
  gender, region, city_type, income_group, employment_type, customer_segment,
  digital_adoption_level, value_segment, activity_segment, complaint_segment, digital_segment))
