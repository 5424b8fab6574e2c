SELECT transaction_date, coalesce(channel, 'MISSING') AS channel, count(*) AS txn_count,
       count(*) FILTER (is_successful = 1) AS successful_count,
       count(*) FILTER (is_successful = 0) AS failed_count,
       coalesce(sum(amount) FILTER (is_successful = 1), 0)::DECIMAL(26, 2) AS successful_amount,
       successful_count / txn_count AS success_rate
FROM bank_transactions
GROUP BY 1, 2
