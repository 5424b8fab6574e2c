SELECT * EXCLUDE (versions),
       if(transaction_id IN (SELECT transaction_id FROM bank_transactions), 'replaced', 'inserted')
         AS merge_action
FROM stream_transaction_upsert
UNION ALL
SELECT *, NULL, 'kept' FROM bank_transactions ANTI JOIN transaction_feed USING (transaction_id)
