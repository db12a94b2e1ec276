SELECT grouping(terminal_id, carrier, clearance_status)::INT AS rolled_up,
       terminal_id, carrier, clearance_status, count(*) AS fact_rows,
       count(DISTINCT container_id) AS containers, avg(dwell_hours) AS avg_dwell_hours
FROM fact GROUP BY CUBE (terminal_id, carrier, clearance_status) HAVING count(*) > 0
