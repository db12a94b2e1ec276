SELECT * EXCLUDE (source_file, landed_at, decision, precedence) FROM waits
