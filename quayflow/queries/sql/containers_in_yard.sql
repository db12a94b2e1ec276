WITH latest AS (
    SELECT *, TIMESTAMP '2024-03-31 12:00:00' AS clock FROM movements_parsed
    WHERE container_id IS NOT NULL AND arrival_time <= clock
    QUALIFY arrival_time = max(arrival_time) OVER (PARTITION BY container_id)
)
SELECT container_id, max(terminal_id) AS terminal_id, arrival_time,
       date_diff('hour', arrival_time, clock) AS hours_in_yard
FROM latest GROUP BY container_id, arrival_time, clock
HAVING count(*) FILTER (departure_time <= clock) = 0
