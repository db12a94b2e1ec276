WITH recount AS (
    SELECT actual_eta::DATE AS shipment_date, count(*) AS total,
           count(*) FILTER (actual_eta <= eta) AS on_time
    FROM arrived_shipments GROUP BY ALL
)
SELECT shipment_date, coalesce(total_shipments, 0) AS stored_total,
       coalesce(on_time_shipments, 0) AS stored_on_time,
       coalesce(delayed_shipments, 0) AS stored_delayed, on_time_percentage AS stored_percentage,
       coalesce(total, 0) AS true_total, coalesce(on_time, 0) AS true_on_time,
       coalesce(total - on_time, 0) AS true_delayed,
       ((on_time * 100000 // total + 5) // 10 + 50) // 100 AS true_percentage
FROM recount FULL JOIN (FROM stored_on_time WHERE cycle = 3) USING (shipment_date)
WHERE total_shipments IS DISTINCT FROM total OR on_time_shipments IS DISTINCT FROM on_time
