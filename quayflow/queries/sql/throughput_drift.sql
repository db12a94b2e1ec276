SELECT c.terminal_id, c.event_date, 'container_count' AS figure,
       container_count AS "stored", correct
FROM (SELECT terminal_id, arrival_time::DATE AS event_date, count(*) AS correct
      FROM movements GROUP BY ALL) c
LEFT JOIN (FROM stored_throughput WHERE cycle = 3) s
    ON s.terminal_id IS NOT DISTINCT FROM c.terminal_id AND s.event_date = c.event_date
WHERE container_count IS DISTINCT FROM correct
