SELECT *, (rank() OVER (PARTITION BY arrival_month ORDER BY on_time_percentage DESC))::INT
              AS carrier_rank
FROM (
    SELECT date_trunc('month', actual_eta)::DATE AS arrival_month, carrier,
           count(*) AS total_shipments,
           (((count(*) FILTER (actual_eta <= eta) * 100000 // count(*) + 5) // 10) * 0.01)
               ::DECIMAL(5, 2) AS on_time_percentage,
           avg(date_diff('hour', eta, actual_eta)) FILTER (actual_eta > eta) AS avg_delay_hours
    FROM arrived_shipments GROUP BY ALL
)
