WITH payments AS (
  SELECT DISTINCT ON (client_id) client_id, transaction_date AS last_txn_date,
         amount AS last_txn_amount
  FROM bank_transactions
  WHERE is_successful = 1
  ORDER BY transaction_date DESC, transaction_id DESC
), logins AS (
  SELECT client_id, max(event_date) AS last_login_date
  FROM app_events WHERE event_type = 'login' GROUP BY ALL
), complaints AS (
  SELECT client_id, max(ticket_date) AS last_complaint_date
  FROM support_tickets WHERE ticket_type = 'complaint' GROUP BY ALL
)
SELECT *, greatest(last_txn_date, last_login_date) AS last_active_date
FROM payments
FULL JOIN logins USING (client_id)
FULL JOIN complaints USING (client_id)
