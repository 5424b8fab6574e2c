SELECT this.snapshot_date, count(*) AS rows_count, sum(this.target_churn_60d)::BIGINT AS churners,
       avg(this.target_churn_60d) AS churn_rate,
       count(*) FILTER (this.target_churn_60d > earlier.target_churn_60d) AS new_churners,
       count(*) FILTER (this.target_churn_60d < earlier.target_churn_60d) AS recovered,
       is_holiday_season, salary_payment_period, campaign_pressure_index
FROM feature_table this
LEFT JOIN feature_table earlier
  ON earlier.client_id = this.client_id
 AND earlier.snapshot_date = this.snapshot_date - INTERVAL 1 MONTH
LEFT JOIN macro_calendar ON month = this.snapshot_date
GROUP BY ALL
