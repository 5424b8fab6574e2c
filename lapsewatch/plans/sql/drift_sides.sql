-- For each comparison, the dates that are on its expected side, its actual side or both.
WITH comparisons AS (
  SELECT 'train_vs_' || split AS comparison, split AS side FROM split_of_date WHERE split != 'train'
  UNION SELECT snapshot_date::TEXT, snapshot_date::TEXT FROM split_of_date
)
SELECT comparison, snapshot_date, split = 'train' AS expected,
       side IN (split, snapshot_date::TEXT) AS actual
FROM comparisons
JOIN split_of_date ON split = 'train' OR side IN (split, snapshot_date::TEXT)
