SELECT * EXCLUDE (source_file, landed_at, raw, decision) FROM customs_parsed
