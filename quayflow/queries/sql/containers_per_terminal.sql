SELECT terminal_id, count(*) AS container_count FROM fact GROUP BY ALL
