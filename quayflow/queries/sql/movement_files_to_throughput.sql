SELECT * EXCLUDE (cycle) FROM stored_throughput WHERE cycle = 3
