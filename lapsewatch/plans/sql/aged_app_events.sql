-- Each snapshot with the client's nearby app events; age is in days, negative for the future.
SELECT s.client_id, snapshot_date, snapshot_date - event_date AS age, event_type
FROM client_snapshots s
LEFT JOIN app_events e
  ON e.client_id = s.client_id AND snapshot_date - event_date BETWEEN -60 AND 90
