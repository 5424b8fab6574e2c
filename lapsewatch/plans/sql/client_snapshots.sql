-- Each client at each month start after their registration.
SELECT client_id, snapshot_date,
       year(age(snapshot_date, birth_date))::INT AS client_age,
       (snapshot_date - registration_date)::INT AS client_tenure_days,
       c.* EXCLUDE (client_id, registration_date, birth_date)
FROM bank_clients c
JOIN (SELECT (DATE '2024-01-01' + to_months(n::INT))::DATE AS snapshot_date FROM range(22) r(n))
  ON registration_date < snapshot_date
