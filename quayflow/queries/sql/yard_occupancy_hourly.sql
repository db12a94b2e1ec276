SELECT terminal_id, at_hour, count(DISTINCT container_id) AS containers
FROM (SELECT *, unnest(generate_series(date_trunc('hour', arrival_time), departure_time,
                                       INTERVAL 1 HOUR)) AS at_hour FROM stays)
WHERE arrival_time <= at_hour AND at_hour < departure_time GROUP BY ALL
