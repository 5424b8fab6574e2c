-- One row per usable score; y is the outcome.
SELECT client_id, snapshot_date, split, target_churn_60d AS y, name[7:] AS model, score
FROM scored_outcomes UNPIVOT (score FOR name IN (COLUMNS('^score_')))
WHERE NOT isnan(score)
