WITH postings (table_name, client_id, day, content) AS (
  SELECT 'bank_products', client_id, open_date, hash(t)
  FROM (SELECT * EXCLUDE (product_id) FROM bank_products) t
  UNION ALL SELECT 'bank_transactions', client_id, transaction_date, hash(t)
  FROM (SELECT * EXCLUDE (transaction_id) FROM bank_transactions) t
  UNION ALL SELECT 'app_events', client_id, event_date, hash(t)
  FROM (SELECT * EXCLUDE (event_id) FROM app_events) t
  UNION ALL SELECT 'support_tickets', client_id, ticket_date, hash(t)
  FROM (SELECT * EXCLUDE (ticket_id) FROM support_tickets) t
  UNION ALL SELECT 'marketing_contacts', client_id, contact_date, hash(t)
  FROM (SELECT * EXCLUDE (contact_id) FROM marketing_contacts) t
  UNION ALL SELECT 'customer_value_monthly', client_id, month, hash(t)
  FROM customer_value_monthly t
)
SELECT table_name, count(*) AS row_count,
       count(*) FILTER (c.client_id IS NULL) AS unknown_client_rows,
       count(DISTINCT p.client_id) FILTER (c.client_id IS NULL) AS unknown_clients,
       count(*) FILTER (day < if(table_name = 'customer_value_monthly',
         date_trunc('month', registration_date), registration_date)) AS early_rows,
       count(*) - count(DISTINCT content) AS repeated_rows,
       (SELECT count(*) FROM bank_clients) - count(DISTINCT c.client_id) AS clients_without_rows
FROM postings p
LEFT JOIN bank_clients c ON c.client_id = p.client_id
GROUP BY table_name
