WITH last_decisions AS (
    SELECT s.* EXCLUDE (dwell_hours), clearance_time, decision
    FROM stays s JOIN customs c
        ON c.container_id = s.container_id
       AND clearance_time BETWEEN arrival_time AND departure_time
    QUALIFY clearance_time = max(clearance_time) OVER (
        PARTITION BY s.container_id, terminal_id, arrival_time, departure_time)
)
SELECT * EXCLUDE (decision), if(bool_or(decision = 'HOLD'), 'HOLD', 'SCAN_REQUIRED') AS open_status
FROM last_decisions GROUP BY ALL HAVING NOT bool_or(decision = 'CLEARED')
