SELECT * EXCLUDE (dwell_hours), max(departure_time) OVER (
    PARTITION BY container_id ORDER BY arrival_time, departure_time, terminal_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_departure
FROM stays QUALIFY arrival_time < earlier_departure
