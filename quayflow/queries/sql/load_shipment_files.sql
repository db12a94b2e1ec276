SELECT * EXCLUDE (landed_at) FROM shipments_text
