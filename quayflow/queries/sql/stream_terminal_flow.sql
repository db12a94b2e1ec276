SELECT terminal_id, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (step = 1) AS arrivals, count(*) FILTER (step = -1) AS departures,
       sum(step)::BIGINT AS net_change
FROM (SELECT terminal_id, arrival_time AS moment, 1 AS step FROM movements
      UNION ALL SELECT terminal_id, departure_time, -1 FROM movements)
GROUP BY ALL
