SELECT DISTINCT container_id FROM movements
