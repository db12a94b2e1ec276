SELECT * FROM movements_text WHERE landed_at > TIMESTAMP '2024-03-29 12:00:00'
