WITH delivery AS MATERIALIZED (
  SELECT fields[1]::BIGINT AS client_id, fields[2]::DATE AS registration_date,
         fields[3]::DATE AS birth_date, fields[4] AS gender, fields[5] AS region,
         fields[6] AS city_type, fields[7] AS income_group, fields[8] AS employment_type,
         fields[9] AS customer_segment, fields[10]::INT AS salary_project_flag,
         fields[11] AS digital_adoption_level,
         fields[12]::DECIMAL(14, 2) AS estimated_monthly_income
  FROM judged_lines
  WHERE target_table = 'bank_clients' AND outcome = 'loaded'
), news AS (
  SELECT * FROM delivery EXCEPT SELECT * FROM bank_clients
)
SELECT *,
       if(client_id IN (SELECT client_id FROM bank_clients), 'updated', 'inserted') AS merge_action
FROM news
UNION ALL
SELECT *, 'unchanged' FROM bank_clients ANTI JOIN news USING (client_id)
