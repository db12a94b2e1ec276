SELECT clearance_status, count(*) AS total_containers FROM fact GROUP BY ALL
