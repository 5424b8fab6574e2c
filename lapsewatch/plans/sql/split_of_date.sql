-- The split of every snapshot date in use.
SELECT snapshot_date,
       CASE WHEN snapshot_date >= DATE '2025-07-01' THEN 'test'
            WHEN snapshot_date >= DATE '2025-01-01' THEN 'valid'
            ELSE 'train' END AS split
FROM (SELECT snapshot_date FROM client_snapshots UNION SELECT snapshot_date FROM model_scores)
