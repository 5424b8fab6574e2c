WITH headers AS (
  SELECT file_name, coalesce(string_split(line_text, ','), []) AS names
  FROM export_lines
  WHERE target_table = 'model_scores' AND line_no = 1
)
SELECT file_name,
       concat_ws(',', if('client_id' IN names, NULL, 'client_id'),
                      if('snapshot_date' IN names, NULL, 'snapshot_date')) AS missing_columns,
       if('score_champion' IN names, 'score_champion', [
         name FOR name IN names IF starts_with(name, 'score_') AND name != 'score_dummy_prior'
       ][1]) AS score_column,
       missing_columns = '' AND score_column IS NOT NULL AS usable,
       (SELECT count(*) FROM export_lines l
        WHERE l.file_name = h.file_name AND target_table = 'model_scores' AND line_no > 1
       ) AS data_lines
FROM headers h
