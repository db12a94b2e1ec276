SELECT m.* EXCLUDE (source_file, landed_at), carrier, vessel_name, origin_port, destination_port
FROM movements m LEFT JOIN shipments USING (shipment_id)
