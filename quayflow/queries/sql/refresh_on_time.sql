SELECT * EXCLUDE (cycle) FROM stored_on_time WHERE cycle = 3
