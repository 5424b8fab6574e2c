WITH seen AS (
  SELECT s.client_id, snapshot_date, product_type AS kind,
         (snapshot_date - open_date)::INT AS open_age,
         (snapshot_date - close_date)::INT AS close_age,
         status = 'active' AND open_age > 0 AND coalesce(close_age, 0) <= 0 AS held
  FROM client_snapshots s
  LEFT JOIN bank_products p ON p.client_id = s.client_id AND snapshot_date - open_date >= -60
)
SELECT client_id, snapshot_date,
       count(*) FILTER (held) AS active_products_count,
       count(*) FILTER (close_age > 0) AS closed_products_count,
       count(DISTINCT kind) FILTER (held) AS product_diversity_score,
       max(if(held AND kind = 'debit_card', 1, 0)) AS has_debit_card,
       max(if(held AND kind = 'credit_card', 1, 0)) AS has_credit_card,
       max(if(held AND kind = 'deposit', 1, 0)) AS has_deposit,
       max(if(held AND kind = 'loan', 1, 0)) AS has_loan,
       max(if(held AND kind = 'mobile_app', 1, 0)) AS has_mobile_app,
       max(if(held AND kind = 'savings_account', 1, 0)) AS has_savings_account,
       min(open_age) FILTER (open_age > 0) AS days_since_last_product_open,
       min(close_age) FILTER (close_age > 0) AS days_since_last_product_close
FROM seen
GROUP BY ALL
