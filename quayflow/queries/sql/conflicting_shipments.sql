SELECT shipment_id, column_name,
       count(DISTINCT value) + (count(value) < count(*))::INT AS variants,
       count(value) < count(*) AS has_null, count(*) AS shipment_rows
FROM (SELECT COLUMNS(* EXCLUDE (source_file, landed_at))::VARCHAR FROM shipments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (shipment_id))))
GROUP BY shipment_id, column_name HAVING variants > 1
