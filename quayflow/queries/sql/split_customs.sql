SELECT * EXCLUDE (source_file, landed_at, raw, reasons, decision, precedence),
       if(len(reasons) = 0, 'clean', 'error') AS route,
       if(route = 'error', TIMESTAMP '2024-03-31 12:00:00', NULL) AS error_logged_time,
       reasons[1] AS error_reason
FROM customs_checked
