SELECT terminal_id, count(DISTINCT container_id) AS containers, count(*) AS movements,
       sum(fanout)::BIGINT AS fact_rows, max(fanout) AS max_fanout
FROM (
    SELECT terminal_id, container_id,
           greatest(1, (SELECT count(*) FROM shipments WHERE shipment_id = m.shipment_id))
           * greatest(1, (SELECT count(*) FROM customs WHERE container_id = m.container_id))
               AS fanout
    FROM movements m
) GROUP BY ALL
