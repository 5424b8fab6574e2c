WITH board AS (
  SELECT m.model, place, nullif(v.roc_auc, 'NaN') AS valid_auc,
         nullif(t.roc_auc, 'NaN') AS test_auc, lift_at_10
  FROM (VALUES ('dummy_prior', 1), ('champion', 2), ('challenger', 3)) m(model, place)
  LEFT JOIN model_auc v ON v.model = m.model AND v.split = 'valid'
  LEFT JOIN model_auc t ON t.model = m.model AND t.split = 'test'
  LEFT JOIN top_share_metrics s ON s.model = m.model AND s.split = 'test'
)
SELECT model, coalesce(valid_auc, 'NaN') AS valid_roc_auc,
       coalesce(test_auc, 'NaN') AS test_roc_auc,
       coalesce(lift_at_10, 'NaN') AS test_lift_at_10,
       row_number() OVER (ORDER BY valid_auc DESC NULLS LAST, place) = 1 AS is_best,
       (row_number() OVER (ORDER BY test_auc DESC NULLS LAST, place))::INT AS test_rank
FROM board
