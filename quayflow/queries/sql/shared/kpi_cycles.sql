-- Three daily cycles: the KPI rows that each writes, and the stored tables after each.
cycles AS (
    SELECT cycle, clock,
           if(cycle = 3, 'infinity'::TIMESTAMP, clock) AS landed_by,
           if(cycle = 1 AND backfills, '-infinity'::DATE, clock::DATE - 1) AS first_day
    FROM (VALUES (1, TIMESTAMP '2024-03-29 12:00:00'), (2, TIMESTAMP '2024-03-30 12:00:00'),
                 (3, TIMESTAMP '2024-03-31 12:00:00')) clocks(cycle, clock), first_cycle
),
seen_movements AS (FROM movements JOIN cycles ON landed_at <= landed_by),
seen_shipments AS (FROM shipments JOIN cycles ON landed_at <= landed_by),
seen_customs AS (FROM customs JOIN cycles ON landed_at <= landed_by),
written_throughput AS (
    SELECT terminal_id, arrival_time::DATE AS event_date, count(*) AS container_count,
           clock AS last_updated_ts
    FROM seen_movements WHERE arrival_time::DATE >= first_day GROUP BY ALL
),
written_on_time AS (
    SELECT actual_eta::DATE AS shipment_date, count(*) AS total_shipments,
           count(*) FILTER (actual_eta <= eta) AS on_time_shipments,
           count(*) FILTER (actual_eta > eta) AS delayed_shipments,
           ((on_time_shipments * 100000 // total_shipments + 5) // 10 + 50) // 100
               AS on_time_percentage,
           clock AS last_updated_ts
    FROM seen_shipments
    JOIN (SELECT cycle, shipment_id, min(arrival_time) AS actual_eta
          FROM seen_movements GROUP BY ALL) USING (cycle, shipment_id)
    WHERE actual_eta::DATE >= first_day GROUP BY shipment_date, clock
),
written_clearance AS (
    SELECT clearance_time::DATE AS clearance_date, count(*) AS total_containers,
           ((2 * sum(hours) + count(hours)) // nullif(2 * count(hours), 0))::BIGINT
               AS avg_clearance_hours,
           count(*) FILTER (hours > 24) AS delayed_containers, clock AS last_updated_ts
    FROM (
        SELECT clock, clearance_time, date_diff('hour', (
            SELECT max(arrival_time) FROM seen_movements m
            WHERE m.cycle = c.cycle AND m.container_id = c.container_id
              AND arrival_time <= clearance_time), clearance_time) AS hours
        FROM seen_customs c WHERE clearance_time::DATE >= first_day
    ) GROUP BY clearance_date, clock
),
stored_throughput AS (
    SELECT cycle, w.* FROM written_throughput w JOIN cycles ON last_updated_ts <= clock
    QUALIFY last_updated_ts
        = max(last_updated_ts) OVER (PARTITION BY cycle, terminal_id, event_date)
),
stored_clearance AS (
    SELECT cycle, w.* FROM written_clearance w JOIN cycles ON last_updated_ts <= clock
    QUALIFY last_updated_ts = max(last_updated_ts) OVER (PARTITION BY cycle, clearance_date)
),
stored_on_time AS (
    SELECT c.cycle, w.* FROM written_on_time w JOIN cycles c ON last_updated_ts <= c.clock
    WHERE NOT EXISTS (
        FROM cycles later WHERE later.clock > last_updated_ts AND later.clock <= c.clock
                            AND shipment_date >= later.first_day)
)
