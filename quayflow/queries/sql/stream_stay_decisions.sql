SELECT container_id, shipment_id, terminal_id, arrival_time, departure_time,
       clearance_status, clearance_time, officer_id
FROM movements JOIN customs USING (container_id)
WHERE clearance_time BETWEEN arrival_time AND departure_time
