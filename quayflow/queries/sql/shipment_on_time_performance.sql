SELECT actual_eta::DATE AS shipment_date, count(*) AS total_shipments,
       count(*) FILTER (actual_eta <= eta) AS on_time_shipments,
       count(*) FILTER (actual_eta > eta) AS delayed_shipments,
       (((on_time_shipments * 100000 // total_shipments + 5) // 10) * 0.01)::DECIMAL(5, 2)
           AS on_time_percentage
FROM arrived_shipments GROUP BY shipment_date
