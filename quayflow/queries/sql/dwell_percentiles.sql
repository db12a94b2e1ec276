SELECT terminal_id, arrival_month, n AS movements, hours[(50 * n + 99) // 100] AS p50_hours,
       hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours,
       hours[n] AS max_hours
FROM (SELECT terminal_id, date_trunc('month', arrival_time)::DATE AS arrival_month, count(*) AS n,
             list(dwell_hours ORDER BY dwell_hours) AS hours FROM movements GROUP BY ALL)
