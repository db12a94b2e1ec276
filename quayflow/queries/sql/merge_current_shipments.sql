SELECT * EXCLUDE (source_file, landed_at),
       (SELECT min(clock) FROM cycles WHERE landed_at <= landed_by) AS last_updated_ts
FROM shipments
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY landed_at DESC, vessel_name DESC, carrier DESC, origin_port DESC,
             destination_port DESC, eta DESC, etd DESC, voyage_no DESC) = 1
