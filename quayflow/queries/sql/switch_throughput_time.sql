SELECT terminal_id, departure_time::DATE AS event_date, count(*) AS container_count,
       clock AS last_updated_ts
FROM seen_movements WHERE cycle = if(departure_time >= DATE '2024-03-30', 3, 2) GROUP BY ALL
