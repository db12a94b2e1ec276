SELECT container_id,
       first(decision ORDER BY clearance_time DESC, precedence DESC) AS current_status,
       max(clearance_time) AS status_time, min(clearance_time) AS first_time,
       count(*) AS decisions, bool_or(decision = 'HOLD') AS ever_held
FROM customs GROUP BY ALL
