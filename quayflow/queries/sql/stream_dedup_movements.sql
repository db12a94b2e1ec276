SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM movements
