SELECT * EXCLUDE (cycle) FROM stored_throughput WHERE cycle = 3 AND terminal_id IS NOT NULL
UNION ALL
SELECT * FROM written_throughput WHERE terminal_id IS NULL
