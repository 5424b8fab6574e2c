WITH past AS (
  SELECT client_id, snapshot_date, if(age > 0, age, NULL) AS days,
         if(age > 0, event_type, NULL) AS kind
  FROM aged_app_events
)
SELECT client_id, snapshot_date,
       count(*) FILTER (kind = 'login' AND days <= 30) AS app_login_count_30d,
       count(*) FILTER (kind = 'login' AND days <= 60) AS app_login_count_60d,
       count(*) FILTER (kind = 'login') AS app_login_count_90d,
       count(*) FILTER (days <= 30) AS app_events_count_30d,
       count(days) AS app_events_count_90d,
       count(DISTINCT kind) AS unique_app_event_types_90d,
       count(DISTINCT days) AS active_app_days_90d,
       (min(days) FILTER (kind = 'login'))::INT AS days_since_last_app_login,
       min(days)::INT AS days_since_last_app_event,
       count(*) FILTER (kind = 'transfer_created') AS transfer_created_count_90d,
       count(*) FILTER (kind = 'payment_created') AS payment_created_count_90d,
       count(*) FILTER (kind = 'balance_view') AS balance_view_count_90d,
       count(*) FILTER (kind = 'support_chat_opened') AS support_chat_opened_count_90d,
       count(*) FILTER (kind = 'loan_offer_view') AS loan_offer_view_count_90d
FROM past
GROUP BY ALL
