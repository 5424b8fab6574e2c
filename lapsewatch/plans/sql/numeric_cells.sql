-- One row per feature row and numeric feature.
SELECT *
FROM (SELECT * FROM numeric_columns NATURAL JOIN split_of_date)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (client_id, snapshot_date, split))))
