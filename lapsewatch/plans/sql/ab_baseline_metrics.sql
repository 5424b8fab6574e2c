WITH anchors AS (
  SELECT client_id AS who, snapshot_date AS s, business_segment, target_churn_60d
  FROM customer_segmentation
  WHERE business_segment != 'standard_monitoring'
), events AS (
  SELECT * FROM activity_rows
  UNION ALL
  SELECT client_id, ticket_date, if(ticket_type = 'complaint', 'complaint', 'ticket')
  FROM support_tickets
), measured AS (
  SELECT anchors.*, count(*) FILTER (kind = 'payment') AS payments,
         count(*) FILTER (kind = 'login') AS logins,
         count(*) FILTER (kind IN ('ticket', 'complaint')) AS tickets,
         count(*) FILTER (kind = 'complaint') AS complaints
  FROM anchors
  LEFT JOIN events ON client_id = who AND day - s BETWEEN 1 AND 60
  GROUP BY ALL
)
SELECT business_segment, count(*) AS customers, 1 - avg(target_churn_60d) AS retention_rate_60d,
       avg(payments) AS transaction_count_60d, avg(logins) AS app_login_count_60d,
       avg((SELECT coalesce(sum(net_value), 0) FROM customer_value_monthly
            WHERE client_id = who
              AND month >= s AND month < s + INTERVAL 2 MONTH)) AS net_value_60d,
       avg(sign(tickets)) AS support_ticket_rate, avg(sign(complaints)) AS complaint_rate
FROM measured
GROUP BY business_segment
