SELECT model, split, 0.2::DOUBLE AS threshold,
       count(*) FILTER (score < 0.2 AND y = 0) AS tn,
       count(*) FILTER (score >= 0.2 AND y = 0) AS fp,
       count(*) FILTER (score < 0.2 AND y = 1) AS fn,
       count(*) FILTER (score >= 0.2 AND y = 1) AS tp
FROM scores_by_model
GROUP BY ALL
