WITH recount AS (
    SELECT clearance_time::DATE AS clearance_date, count(*) AS true_total,
           ((2 * sum(clearance_hours) + count(clearance_hours))
               // nullif(2 * count(clearance_hours), 0))::BIGINT AS true_avg_hours,
           count(*) FILTER (clearance_hours > 24) AS true_delayed
    FROM waits GROUP BY ALL
)
SELECT clearance_date, coalesce(total_containers, 0) AS stored_total,
       avg_clearance_hours AS stored_avg_hours, coalesce(delayed_containers, 0) AS stored_delayed,
       true_total, true_avg_hours, true_delayed
FROM recount LEFT JOIN (FROM stored_clearance WHERE cycle = 3) USING (clearance_date)
WHERE total_containers IS DISTINCT FROM true_total
   OR avg_clearance_hours IS DISTINCT FROM true_avg_hours OR delayed_containers <> true_delayed
