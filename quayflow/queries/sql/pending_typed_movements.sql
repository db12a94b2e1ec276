SELECT container_id, shipment_id, terminal_id, arrival_time, departure_time, status, gate_id,
       crane_id, weight_kg, dwell_hours, source_file, landed_at
FROM movements_checked
WHERE landed_at > TIMESTAMP '2024-03-29 12:00:00' AND landed_at <= TIMESTAMP '2024-03-30 12:00:00'
