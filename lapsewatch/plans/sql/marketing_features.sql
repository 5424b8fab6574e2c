WITH past AS (
  SELECT s.client_id, snapshot_date, (snapshot_date - contact_date)::INT AS days,
         campaign_type, channel, opened_flag, clicked_flag
  FROM client_snapshots s
  LEFT JOIN marketing_contacts m ON m.client_id = s.client_id AND contact_date < snapshot_date
)
SELECT client_id, snapshot_date,
       count(*) FILTER (days <= 30) AS marketing_contacts_30d,
       count(*) FILTER (days <= 90) AS marketing_contacts_90d,
       count(*) FILTER (days <= 90 AND campaign_type = 'retention') AS retention_contacts_90d,
       avg(opened_flag) FILTER (days <= 90) AS campaign_open_rate_90d,
       avg(clicked_flag) FILTER (days <= 90) AS campaign_click_rate_90d,
       count(*) FILTER (days <= 90 AND channel = 'push') AS push_contacts_90d,
       count(*) FILTER (days <= 90 AND channel = 'sms') AS sms_contacts_90d,
       count(*) FILTER (days <= 90 AND channel = 'email') AS email_contacts_90d,
       count(*) FILTER (days <= 90 AND channel = 'call') AS call_contacts_90d,
       min(days) AS days_since_last_marketing_contact
FROM past
GROUP BY ALL
