SELECT * EXCLUDE (source_file, landed_at, actual_eta), eta AS planned_eta, actual_eta
FROM arrived_shipments
