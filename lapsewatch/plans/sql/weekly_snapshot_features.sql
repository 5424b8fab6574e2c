WITH spine AS (
  SELECT client_id AS who, DATE '2024-01-01' + 7 * n::INT AS s
  FROM bank_clients
  JOIN range(92) r(n) ON registration_date < DATE '2024-01-01' + 7 * n::INT
), paid AS (
  SELECT client_id, transaction_date AS day, amount FROM bank_transactions WHERE is_successful = 1
), measured AS (
  SELECT who AS client_id, s AS snapshot_date,
         (SELECT count(*) FROM paid
          WHERE client_id = who AND s - day BETWEEN 1 AND 90) AS txn_count_90d,
         (SELECT coalesce(sum(amount), 0)::DOUBLE FROM paid
          WHERE client_id = who AND s - day BETWEEN 1 AND 90) AS txn_sum_90d,
         (s - (SELECT max(day) FROM paid
               WHERE client_id = who AND s - day BETWEEN 1 AND 180))::INT AS days_since_last_txn,
         (SELECT count(*) FROM activity_rows
          WHERE client_id = who AND kind = 'login'
            AND s - day BETWEEN 1 AND 90) AS app_login_count_90d,
         (SELECT count(*) FROM bank_products
          WHERE client_id = who AND status = 'active'
            AND open_date < s AND coalesce(close_date, s) >= s) AS active_products_count,
         (SELECT coalesce(sum(net_value), 0)::DOUBLE FROM customer_value_monthly
          WHERE client_id = who AND date_diff('month', month, s) BETWEEN 1 AND 3) AS net_value_3m,
         (SELECT (count(*) = 0)::INT FROM activity_rows
          WHERE client_id = who AND day - s BETWEEN 1 AND 60) AS target_churn_60d
  FROM spine
)
SELECT * FROM measured WHERE txn_count_90d + app_login_count_90d + active_products_count > 0
