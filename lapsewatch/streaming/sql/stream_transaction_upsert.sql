SELECT DISTINCT * EXCLUDE (change_id, changed_at), change_id,
       count(DISTINCT change_id) OVER (PARTITION BY transaction_id) AS versions
FROM transaction_feed
QUALIFY change_id = max(change_id) OVER (PARTITION BY transaction_id)
