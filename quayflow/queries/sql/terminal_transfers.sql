SELECT terminal_id AS from_terminal, to_terminal, count(*) AS moves,
       count(DISTINCT container_id) AS containers,
       avg(date_diff('hour', departure_time, next_arrival)) AS avg_gap_hours
FROM (
    SELECT *, lead(terminal_id) OVER w AS to_terminal, lead(arrival_time) OVER w AS next_arrival
    FROM stays WINDOW w AS (
        PARTITION BY container_id ORDER BY arrival_time, departure_time, terminal_id NULLS FIRST)
) WHERE next_arrival IS NOT NULL GROUP BY ALL
