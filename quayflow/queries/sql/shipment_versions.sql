WITH landings AS (
    SELECT *, to_json([vessel_name, carrier, origin_port, destination_port,
                       eta::VARCHAR, etd::VARCHAR, voyage_no])::VARCHAR AS details
    FROM shipments QUALIFY row_number() OVER (
        PARTITION BY shipment_id, landed_at
        ORDER BY vessel_name DESC, carrier DESC, origin_port DESC,
                 destination_port DESC, eta DESC, etd DESC, voyage_no DESC) = 1
),
changes AS (
    FROM landings
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY shipment_id ORDER BY landed_at)
)
SELECT * EXCLUDE (source_file, landed_at, details), (row_number() OVER w)::INT AS version,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at)
