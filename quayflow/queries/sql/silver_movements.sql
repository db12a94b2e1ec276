SELECT * EXCLUDE (source_file, landed_at, raw, reasons), source_file, landed_at,
       reasons[1] AS error_reason
FROM movements_checked
