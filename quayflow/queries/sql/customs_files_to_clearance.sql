SELECT * EXCLUDE (cycle) FROM stored_clearance WHERE cycle = 3
