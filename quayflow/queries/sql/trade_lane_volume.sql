SELECT origin_port, destination_port, date_trunc('month', arrival_time)::DATE AS arrival_month,
       count(*) AS movements, count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT container_id) AS containers, sum(weight_kg) AS total_weight_kg
FROM movements
JOIN (SELECT DISTINCT shipment_id, origin_port, destination_port FROM shipments) USING (shipment_id)
GROUP BY ALL
