WITH lost(feed, column_name, value) AS (
    SELECT 'movements', 'arrival_time', raw.arrival_time
    FROM movements_parsed WHERE arrival_time IS NULL
    UNION ALL SELECT 'movements', 'departure_time', raw.departure_time
    FROM movements_parsed WHERE departure_time IS NULL
    UNION ALL SELECT 'movements', 'weight', raw.weight FROM movements_parsed WHERE weight_kg IS NULL
    UNION ALL SELECT 'shipments', 'eta', raw.eta FROM shipments_parsed WHERE eta IS NULL
    UNION ALL SELECT 'shipments', 'etd', raw.etd FROM shipments_parsed WHERE etd IS NULL
    UNION ALL SELECT 'customs', 'clearance_time', raw.clearance_time
    FROM customs_parsed WHERE clearance_time IS NULL
)
SELECT feed, column_name,
       regexp_replace(regexp_replace(value, '[a-zA-Z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS value_count, min(value) AS example
FROM lost WHERE value IS NOT NULL GROUP BY ALL
