WITH past AS (
  SELECT s.client_id, snapshot_date, (snapshot_date - ticket_date)::INT AS days,
         ticket_type = 'complaint' AS complained, status, priority, satisfaction_score AS stars
  FROM client_snapshots s
  LEFT JOIN support_tickets t ON t.client_id = s.client_id AND ticket_date < snapshot_date
)
SELECT client_id, snapshot_date,
       count(*) FILTER (days <= 30) AS tickets_count_30d,
       count(*) FILTER (days <= 90) AS tickets_count_90d,
       count(*) FILTER (days <= 90 AND complained) AS complaints_count_90d,
       count(*) FILTER (days <= 90 AND priority = 'critical') AS critical_tickets_count_90d,
       count(*) FILTER (status = 'open') AS open_tickets_count,
       count(*) FILTER (days <= 90 AND status = 'escalated') AS escalated_tickets_count_90d,
       avg(stars) FILTER (days <= 90) AS avg_satisfaction_score_90d,
       min(stars) FILTER (days <= 90) AS min_satisfaction_score_90d,
       min(days) AS days_since_last_ticket,
       min(days) FILTER (complained) AS days_since_last_complaint
FROM past
GROUP BY ALL
