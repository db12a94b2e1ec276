SELECT DISTINCT terminal_id FROM movements
