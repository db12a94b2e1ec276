SELECT * EXCLUDE (landed_at) FROM customs_text
