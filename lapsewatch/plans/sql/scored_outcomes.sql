SELECT DISTINCT client_id, snapshot_date, split,
       (NOT EXISTS (
         SELECT 1 FROM activity_rows a
         WHERE a.client_id = s.client_id AND day - snapshot_date BETWEEN 1 AND 60
       ))::INT AS target_churn_60d,
       score_dummy_prior, score_champion, score_challenger
FROM model_scores s NATURAL JOIN split_of_date
