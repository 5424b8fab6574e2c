WITH marked AS (
  SELECT *, age BETWEEN 1 AND 90 AS recent, recent AND ok AS paid FROM aged_transactions
)
SELECT client_id, snapshot_date,
       avg(if(ok, 1, 0)) FILTER (recent) AS successful_txn_rate_90d,
       count(*) FILTER (recent AND is_successful = 0) AS failed_txn_count_90d,
       count(*) FILTER (paid AND transaction_type = 'cash_withdrawal') AS cash_withdrawal_count_90d,
       count(*) FILTER (paid AND transaction_type = 'card_purchase') AS card_purchase_count_90d,
       count(*) FILTER (paid AND transaction_type = 'p2p_transfer') AS p2p_transfer_count_90d,
       count(*) FILTER (paid AND transaction_type = 'utility_payment') AS utility_payment_count_90d,
       avg(if(channel = 'mobile_app', 1, 0)) FILTER (paid) AS mobile_txn_share_90d,
       avg(if(channel = 'atm', 1, 0)) FILTER (paid) AS atm_txn_share_90d,
       avg(if(channel = 'branch', 1, 0)) FILTER (paid) AS branch_txn_share_90d
FROM marked
GROUP BY ALL
