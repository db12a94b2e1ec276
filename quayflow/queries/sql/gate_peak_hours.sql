SELECT terminal_id, gate_id, departure_date, sum(n)::BIGINT AS departures,
       first(clock_hour ORDER BY n DESC, clock_hour)::INT AS peak_hour, max(n) AS peak_departures
FROM (SELECT terminal_id, gate_id, departure_time::DATE AS departure_date,
             hour(departure_time) AS clock_hour, count(*) AS n FROM movements GROUP BY ALL)
GROUP BY ALL
