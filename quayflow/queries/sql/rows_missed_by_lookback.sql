SELECT feed, event_date, count(*) AS clean_rows,
       count(*) FILTER (landed_at::DATE - event_date > 1) AS missed_rows,
       max(landed_at::DATE - event_date)::INT AS max_lag_days
FROM (SELECT 'movements' AS feed, arrival_time::DATE AS event_date, landed_at FROM movements
      UNION ALL SELECT 'customs', clearance_time::DATE, landed_at FROM customs)
GROUP BY ALL
