WITH named AS (
  SELECT l.line_id, score_column, string_split(h.line_text, ',') AS names,
         fields[list_position(names, 'client_id')] AS who,
         fields[list_position(names, 'snapshot_date')] AS day,
         fields[list_position(names, score_column)] AS score
  FROM split_lines l
  JOIN predictions_header_check USING (file_name)
  JOIN export_lines h ON h.file_name = l.file_name AND h.line_no = 1
  WHERE l.target_table = 'model_scores' AND usable AND len(fields) = len(names)
)
SELECT line_id,
       if(regexp_full_match(who, '-?\d+'), try_cast(who AS BIGINT), NULL) AS client_id,
       try_cast(day AS DATE) AS snapshot_date, score_column,
       if(regexp_full_match(score, '-?\d+(\.\d+)?([eE][-+]?\d+)?'), try_cast(score AS DOUBLE), NULL)
         AS churn_score,
       CASE WHEN day >= '2025-07-01' THEN 'test' WHEN day >= '2025-01-01' THEN 'valid'
            ELSE 'train' END AS split
FROM named
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
