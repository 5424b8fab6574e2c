-- Each snapshot with the client's nearby transactions; age is in days, negative for the future.
SELECT s.client_id, snapshot_date, snapshot_date - transaction_date AS age,
       transaction_type, amount, channel, is_successful, is_successful = 1 AS ok
FROM client_snapshots s
LEFT JOIN bank_transactions t
  ON t.client_id = s.client_id AND snapshot_date - transaction_date BETWEEN -60 AND 180
