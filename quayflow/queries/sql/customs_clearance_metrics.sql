SELECT clearance_time::DATE AS clearance_date, count(*) AS total_containers,
       avg(clearance_hours) AS avg_clearance_hours,
       count(*) FILTER (clearance_hours > 24) AS delayed_containers
FROM waits GROUP BY ALL
