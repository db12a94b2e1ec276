WITH seen AS (FROM all_checked JOIN cycles ON landed_at <= landed_by),
table_rows(cycle, table_name) AS (
    SELECT cycle, feed || unnest(['_raw', '_typed', if(len(reasons) = 0, '_clean', '_error')])
    FROM seen
    UNION ALL SELECT cycle, 'dim_container' FROM seen_movements GROUP BY cycle, container_id
    UNION ALL SELECT cycle, 'dim_terminal' FROM seen_movements GROUP BY cycle, terminal_id
    UNION ALL SELECT cycle, 'dim_shipment' FROM seen_shipments
        GROUP BY cycle, shipment_id, vessel_name, carrier, origin_port, destination_port, voyage_no
    UNION ALL SELECT cycle, 'fact_container_movement' FROM seen_movements
        LEFT JOIN seen_shipments USING (cycle, shipment_id)
        LEFT JOIN seen_customs USING (cycle, container_id)
    UNION ALL SELECT cycle, 'daily_container_throughput' FROM stored_throughput
    UNION ALL SELECT cycle, 'shipment_on_time_performance' FROM stored_on_time
    UNION ALL SELECT cycle, 'customs_clearance_metrics' FROM stored_clearance
),
names(table_name) AS (
    SELECT feed || unnest(['_raw', '_typed', '_clean', '_error'])
    FROM (VALUES ('movements'), ('shipments'), ('customs')) feeds(feed)
    UNION ALL SELECT unnest([
        'dim_container', 'dim_terminal', 'dim_shipment', 'fact_container_movement',
        'daily_container_throughput', 'shipment_on_time_performance', 'customs_clearance_metrics'])
)
SELECT c.cycle, n.table_name,
       (SELECT count(*) FROM table_rows r
        WHERE r.cycle = c.cycle AND r.table_name = n.table_name) AS row_count
FROM cycles c, names n
