SELECT fields[1]::BIGINT AS transaction_id, fields[2]::BIGINT AS client_id,
       fields[3]::DATE AS transaction_date, fields[4] AS transaction_type,
       fields[5]::DECIMAL(16, 2) AS amount, fields[6] AS channel, fields[7] AS merchant_category,
       fields[8]::INT AS is_successful, line_id
FROM judged_lines
WHERE target_table = 'bank_transactions' AND outcome = 'loaded'
