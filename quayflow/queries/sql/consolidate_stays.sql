SELECT container_id, shipment_id, arrival_time, terminal_id, departure_time, weight_kg, dwell_hours,
       count(*) FILTER (departure_time IS NULL) OVER stay AS open_reports,
       count(departure_time) OVER stay AS closed_reports,
       count(DISTINCT (terminal_id, departure_time, weight_kg))
           FILTER (departure_time IS NOT NULL) OVER stay > 1 AS corrected
FROM movements_checked WHERE reasons IN ([], ['INVALID_DEPARTURE_TIME'])
WINDOW stay AS (PARTITION BY container_id, shipment_id, arrival_time)
QUALIFY row_number() OVER (
    PARTITION BY container_id, shipment_id, arrival_time
    ORDER BY departure_time IS NULL, landed_at DESC, departure_time DESC,
             terminal_id DESC NULLS LAST, weight_kg DESC NULLS LAST) = 1
