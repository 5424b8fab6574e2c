SELECT DISTINCT model, split, score AS threshold,
       (sum(y) OVER at_least)::BIGINT AS tp, (sum(1 - y) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(y) OVER whole, 0) AS recall,
       fp / nullif(sum(1 - y) OVER whole, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision
FROM scores_by_model
WINDOW whole AS (PARTITION BY model, split),
       at_least AS (PARTITION BY model, split ORDER BY score DESC)
