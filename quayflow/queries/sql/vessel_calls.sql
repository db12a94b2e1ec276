WITH calls AS (
    SELECT vessel_name, voyage_no, min(eta) AS planned_eta, max(etd) AS planned_etd,
           count(DISTINCT shipment_id) AS shipments
    FROM shipments WHERE vessel_name IS NOT NULL AND voyage_no IS NOT NULL GROUP BY ALL
),
arrivals AS (
    SELECT vessel_name, voyage_no, container_id, min(arrival_time) AS arrived
    FROM shipments JOIN movements USING (shipment_id) GROUP BY ALL
)
SELECT calls.*, count(arrived) AS containers, min(arrived) AS first_arrival,
       max(arrived) AS last_arrival, count(*) FILTER (arrived > planned_etd) AS after_etd
FROM calls LEFT JOIN arrivals USING (vessel_name, voyage_no) GROUP BY ALL
