WITH mended AS (
    SELECT *, list_transform(
        list_transform([raw.arrival_time, raw.departure_time], lambda text: regexp_replace(
            regexp_replace(trim(text, E' \t\r\n'), '^(.{10})T', '\1 ', 's'), '\.[0-9]+$', '')),
        lambda text: CASE WHEN regexp_full_match(text, '{time_layout}') AND text >= '0001'
                          THEN try_cast(text AS TIMESTAMP) END) AS times
    FROM movements_checked WHERE len(reasons) > 0
)
SELECT container_id, shipment_id, terminal_id, times[1] AS arrival_time, times[2] AS departure_time,
       status, gate_id, crane_id, weight_kg, date_diff('hour', times[1], times[2]) AS dwell_hours,
       reasons[1] AS old_reason,
       coalesce(if(container_id IS NULL, 'MISSING_CONTAINER_ID', NULL),
                if(times[1] IS NULL, 'INVALID_ARRIVAL_TIME', NULL),
                if(times[2] IS NULL, 'INVALID_DEPARTURE_TIME', NULL),
                if(date_diff('hour', times[1], times[2]) < 0, 'NEGATIVE_DWELL_TIME', NULL),
                if(shipment_id IS NULL, 'UNKNOWN', NULL)) AS new_reason
FROM mended
