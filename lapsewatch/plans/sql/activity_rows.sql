-- Every sign of life of a client.
SELECT client_id, transaction_date AS day, 'payment' AS kind
FROM bank_transactions WHERE is_successful = 1
UNION ALL SELECT client_id, event_date, 'login' FROM app_events WHERE event_type = 'login'
UNION ALL SELECT client_id, open_date, 'opening' FROM bank_products WHERE open_date IS NOT NULL
