WITH latest AS (
    FROM shipments QUALIFY row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY landed_at DESC, vessel_name DESC, carrier DESC, origin_port DESC,
                 destination_port DESC, eta DESC, etd DESC, voyage_no DESC) = 1
)
SELECT m.container_id, m.shipment_id, terminal_id, arrival_time, departure_time, dwell_hours,
       weight_kg, carrier, vessel_name, origin_port, destination_port,
       import_export, clearance_status, clearance_time
FROM (SELECT *, row_number() OVER () AS movement FROM movements) m
LEFT JOIN latest USING (shipment_id)
LEFT JOIN customs c ON c.container_id = m.container_id AND clearance_time <= departure_time
QUALIFY row_number() OVER (
    PARTITION BY movement
    ORDER BY clearance_time DESC, precedence DESC, clearance_status DESC, import_export DESC) = 1
