SELECT DISTINCT * EXCLUDE (eta, etd, source_file, landed_at) FROM shipments
