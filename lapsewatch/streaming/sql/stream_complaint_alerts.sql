SELECT ticket_id, t.client_id, ticket_date, priority, snapshot_date AS score_date, churn_score,
       coalesce(churn_score >= 0.2, false) AS alert
FROM support_tickets t
ASOF LEFT JOIN (SELECT * FROM risk_quintiles WHERE churn_score IS NOT NULL) s
  ON s.client_id = t.client_id AND ticket_date >= snapshot_date
WHERE ticket_type = 'complaint'
