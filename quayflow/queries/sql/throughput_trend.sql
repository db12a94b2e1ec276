WITH days AS (
    SELECT terminal_id, arrival_time::DATE AS event_date, count(*) AS n FROM movements GROUP BY ALL
)
SELECT d.terminal_id, d.event_date, d.n AS container_count,
       sum(if(d.event_date - e.event_date < 7, e.n, 0))::BIGINT AS last_7_days,
       sum(if(d.event_date - e.event_date = 7, e.n, 0))::BIGINT AS week_ago_count,
       sum(e.n)::BIGINT AS running_total
FROM days d
JOIN days e ON d.terminal_id IS NOT DISTINCT FROM e.terminal_id AND e.event_date <= d.event_date
GROUP BY d.terminal_id, d.event_date, d.n
