-- The outcome of each exported line, judged by the column types of the table that it is meant for.
WITH layout AS (
  SELECT table_name AS target_table, column_name, ordinal_position AS place, data_type,
         max(ordinal_position) OVER (PARTITION BY table_name) AS width,
         ordinal_position <= CASE table_name WHEN 'macro_calendar' THEN 1
           WHEN 'bank_products' THEN 2 WHEN 'customer_value_monthly' THEN 2 ELSE 3 END AS required
  FROM information_schema.columns
  WHERE table_name IN ('bank_clients', 'bank_products', 'bank_transactions', 'app_events',
    'support_tickets', 'marketing_contacts', 'customer_value_monthly', 'macro_calendar')
), cells AS (
  SELECT line_id, place, column_name, required, len(fields) IS DISTINCT FROM width AS malformed,
         fields[place] AS cell,
         regexp_full_match(cell, '-?\d+') AS whole,
         regexp_full_match(cell, '-?\d+(\.\d+)?') AS number,
         CASE data_type
           WHEN 'VARCHAR' THEN length(cell) <= if(column_name = 'gender', 1, 50)
           WHEN 'BIGINT' THEN whole AND try_cast(cell AS BIGINT) IS NOT NULL
           WHEN 'INTEGER' THEN whole AND try_cast(cell AS INT) IS NOT NULL
           WHEN 'DECIMAL(16,2)' THEN number AND try_cast(cell AS DECIMAL(16, 2)) IS NOT NULL
           WHEN 'DECIMAL(14,2)' THEN number AND try_cast(cell AS DECIMAL(14, 2)) IS NOT NULL
           WHEN 'DECIMAL(10,4)' THEN number AND try_cast(cell AS DECIMAL(10, 4)) IS NOT NULL
           WHEN 'DATE' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                            AND try_cast(cell AS DATE) IS NOT NULL
         END AS fits
  FROM split_lines
  JOIN layout USING (target_table)
), faults AS (
  SELECT line_id, malformed,
         arg_min(column_name, place) FILTER (cell IS NOT NULL AND NOT fits) AS misfit,
         arg_min(column_name, place) FILTER (cell IS NULL AND required) AS absent
  FROM cells
  GROUP BY ALL
), checked AS (
  SELECT *, CASE WHEN malformed THEN 'malformed' WHEN misfit IS NOT NULL THEN 'bad_value'
                 WHEN absent IS NOT NULL THEN 'missing_required' END AS fault
  FROM split_lines
  JOIN faults USING (line_id)
), keyed AS (
  SELECT *, CASE WHEN fault IS NULL AND target_table != 'customer_value_monthly' THEN nullif(
              min(line_id) OVER (PARTITION BY target_table, fault,
                                 coalesce(try_cast(fields[1] AS BIGINT)::TEXT, fields[1])),
              line_id) END AS kept_line_id
  FROM checked
)
SELECT line_id, file_name, target_table, line_no, line_text,
       coalesce(fault, if(kept_line_id IS NULL, 'loaded', 'duplicate_key')) AS outcome,
       if(malformed, NULL, coalesce(misfit, absent)) AS column_name, kept_line_id, fields
FROM keyed
