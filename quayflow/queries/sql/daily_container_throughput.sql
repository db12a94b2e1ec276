SELECT terminal_id, arrival_time::DATE AS event_date, count(*) AS container_count
FROM movements GROUP BY ALL
