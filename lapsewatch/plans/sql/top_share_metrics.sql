WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY model, split) AS n,
         row_number() OVER (PARTITION BY model, split
                            ORDER BY score DESC, client_id, snapshot_date) - 1 AS ahead,
         ahead * 10 < n AS in_10, ahead * 5 < n AS in_20
  FROM scores_by_model
)
SELECT model, split, count(*) AS rows,
       coalesce(sum(y) FILTER (in_10) / nullif(sum(y), 0), 'NaN') AS recall_at_10,
       coalesce(sum(y) FILTER (in_20) / nullif(sum(y), 0), 'NaN') AS recall_at_20,
       coalesce(avg(y) FILTER (in_10) / nullif(avg(y), 0), 'NaN') AS lift_at_10,
       coalesce(avg(y) FILTER (in_20) / nullif(avg(y), 0), 'NaN') AS lift_at_20
FROM ranked
GROUP BY ALL
