SELECT * EXCLUDE (landed_at) FROM movements_text
