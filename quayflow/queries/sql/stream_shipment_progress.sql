SELECT shipment_id, planned_eta, actual_eta, last_departure, coalesce(n, 0) AS movements,
       CASE WHEN planned_eta IS NULL THEN 'UNANNOUNCED' WHEN n IS NULL THEN 'EXPECTED'
            WHEN actual_eta <= planned_eta THEN 'ON_TIME' ELSE 'DELAYED' END AS state
FROM (SELECT shipment_id, first(eta ORDER BY landed_at DESC, eta DESC) AS planned_eta
      FROM shipments GROUP BY ALL)
FULL JOIN (SELECT shipment_id, min(arrival_time) AS actual_eta,
                  max(departure_time) AS last_departure, count(*) AS n
           FROM movements GROUP BY ALL) USING (shipment_id)
