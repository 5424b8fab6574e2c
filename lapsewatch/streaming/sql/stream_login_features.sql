WITH logins AS (
  SELECT client_id, snapshot_date, (snapshot_date - event_date)::INT AS days
  FROM app_events
  JOIN (SELECT (DATE '2024-01-01' + to_months(n::INT))::DATE AS snapshot_date FROM range(22) r(n))
    ON snapshot_date - event_date BETWEEN 1 AND 90
  WHERE event_type = 'login'
)
SELECT client_id, snapshot_date,
       count(*) FILTER (days <= 30) AS app_login_count_30d,
       count(*) FILTER (days <= 60) AS app_login_count_60d,
       count(*) AS app_login_count_90d,
       app_login_count_60d - app_login_count_30d AS app_login_prev30,
       (app_login_count_30d - app_login_prev30) / greatest(app_login_prev30, 1)
         AS app_login_change_pct_30d,
       min(days) AS days_since_last_app_login
FROM logins
GROUP BY 1, 2
