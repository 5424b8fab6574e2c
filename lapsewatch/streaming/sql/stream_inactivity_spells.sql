SELECT client_id, day AS last_active_date, day + 60 AS alert_date,
       lead(day) OVER (PARTITION BY client_id ORDER BY day) AS return_date
FROM (SELECT DISTINCT client_id, day FROM activity_rows WHERE year(day) BETWEEN 2023 AND 2025)
QUALIFY year(alert_date) <= 2025 AND (return_date IS NULL OR return_date > alert_date)
