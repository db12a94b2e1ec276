SELECT terminal_id, date_trunc('month', arrival_time)::DATE AS arrival_month,
       (row_number() OVER (
           PARTITION BY terminal_id, arrival_month
           ORDER BY dwell_hours DESC, container_id, arrival_time, departure_time
       ))::INT AS stay_rank,
       container_id, arrival_time, departure_time, dwell_hours
FROM stays QUALIFY stay_rank <= 10
