SELECT fields[1]::BIGINT AS event_id, fields[2]::BIGINT AS client_id, fields[3]::DATE AS event_date,
       fields[4] AS event_type, fields[5] AS device_type, fields[6]::BIGINT AS session_id, line_id
FROM judged_lines
WHERE target_table = 'app_events' AND outcome = 'loaded'
