SELECT * EXCLUDE (source_file, landed_at) FROM movements
WHERE arrival_time >= TIMESTAMP '2024-03-30 00:00:00'
