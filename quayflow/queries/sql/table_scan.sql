SELECT clearance_time::DATE AS clearance_date, count(*) AS total_containers,
       floor(avg(clearance_hours) + 0.5)::BIGINT AS avg_clearance_hours,
       count(*) FILTER (clearance_hours > 24) AS delayed_containers,
       TIMESTAMP '2024-03-31 12:00:00' AS last_updated_ts
FROM waits GROUP BY ALL
