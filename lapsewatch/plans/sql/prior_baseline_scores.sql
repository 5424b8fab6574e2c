SELECT client_id, snapshot_date, split, target_churn_60d,
       avg(target_churn_60d) FILTER (split = 'train') OVER () AS score
FROM feature_table NATURAL JOIN split_of_date
