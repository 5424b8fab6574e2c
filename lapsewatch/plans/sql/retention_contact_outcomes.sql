WITH answered AS (
  SELECT q.*, CASE WHEN bool_or(clicked_flag = 1) THEN 'clicked'
                   WHEN bool_or(opened_flag = 1) THEN 'opened'
                   WHEN count(contact_id) > 0 THEN 'contacted' ELSE 'none' END AS response
  FROM risk_quintiles q
  LEFT JOIN marketing_contacts m
    ON m.client_id = q.client_id AND campaign_type = 'retention'
   AND snapshot_date - contact_date BETWEEN 1 AND 90
  WHERE risk_segment IS NOT NULL
  GROUP BY ALL
)
SELECT risk_segment, response, count(*) AS customers, sum(target_churn_60d)::BIGINT AS churners,
       avg(target_churn_60d) AS churn_rate, avg(churn_score) AS avg_churn_score
FROM answered NATURAL JOIN scored_outcomes
GROUP BY ALL
