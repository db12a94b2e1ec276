SELECT m.* EXCLUDE (source_file, landed_at), import_export, clearance_status, clearance_time
FROM movements m LEFT JOIN customs USING (container_id)
