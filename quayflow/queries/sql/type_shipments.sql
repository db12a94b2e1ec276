SELECT * EXCLUDE (source_file, landed_at, raw) FROM shipments_parsed
