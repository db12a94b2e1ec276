-- Typed, checked and clean rows of the three feeds, and the steps that many queries share.
movements_parsed AS (
    SELECT
        m.container_id, m.shipment_id, m.terminal_id,
        CASE WHEN regexp_full_match(arrival_time, '{time_layout}') AND arrival_time >= '0001'
             THEN try_cast(arrival_time AS TIMESTAMP) END AS arrival_time,
        CASE WHEN regexp_full_match(departure_time, '{time_layout}') AND departure_time >= '0001'
             THEN try_cast(departure_time AS TIMESTAMP) END AS departure_time,
        upper(replace(status, 'ß', 'SS')) AS status, gate_id, crane_id,
        CASE WHEN regexp_full_match(weight, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(weight) AS DECIMAL(38, 0)) END AS weight_kg,
        source_file, landed_at, m AS raw
    FROM movements_text m
),
movements_checked AS (
    SELECT *, date_diff('hour', arrival_time, departure_time) AS dwell_hours,
        list_filter([
            if(container_id IS NULL, 'MISSING_CONTAINER_ID', NULL),
            if(arrival_time IS NULL, 'INVALID_ARRIVAL_TIME', NULL),
            if(departure_time IS NULL, 'INVALID_DEPARTURE_TIME', NULL),
            if(dwell_hours < 0, 'NEGATIVE_DWELL_TIME', NULL),
            if(shipment_id IS NULL, 'UNKNOWN', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM movements_parsed
),
shipments_parsed AS (
    SELECT s.* REPLACE (
        CASE WHEN regexp_full_match(eta, '{time_layout}') AND eta >= '0001'
             THEN try_cast(eta AS TIMESTAMP) END AS eta,
        CASE WHEN regexp_full_match(etd, '{time_layout}') AND etd >= '0001'
             THEN try_cast(etd AS TIMESTAMP) END AS etd
    ), s AS raw
    FROM shipments_text s
),
shipments_checked AS (
    SELECT *, list_filter([
            if(shipment_id IS NULL, 'MISSING_SHIPMENT_ID', NULL),
            if(eta IS NULL, 'INVALID_ETA', NULL),
            if(etd IS NULL, 'INVALID_ETD', NULL),
            if(etd < eta, 'ETD_BEFORE_ETA', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM shipments_parsed
),
customs_parsed AS (
    SELECT c.* REPLACE (
        CASE WHEN regexp_full_match(clearance_time, '{time_layout}') AND clearance_time >= '0001'
             THEN try_cast(clearance_time AS TIMESTAMP) END AS clearance_time
    ), upper(clearance_status) AS decision, c AS raw
    FROM customs_text c
),
customs_checked AS (
    SELECT *, list_position(['SCAN_REQUIRED', 'HOLD', 'CLEARED'], decision) AS precedence,
        list_filter([
            if(container_id IS NULL, 'MISSING_CONTAINER_ID', NULL),
            if(clearance_time IS NULL, 'INVALID_CLEARANCE_TIME', NULL),
            if(decision IS NULL, 'MISSING_CLEARANCE', NULL),
            if(decision IS NOT NULL AND precedence IS NULL, 'UNKNOWN_CLEARANCE_STATUS', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM customs_parsed
),
all_checked AS (
    SELECT 'movements' AS feed, source_file, landed_at, reasons FROM movements_checked
    UNION ALL SELECT 'shipments', source_file, landed_at, reasons FROM shipments_checked
    UNION ALL SELECT 'customs', source_file, landed_at, reasons FROM customs_checked
),
movements AS (SELECT * EXCLUDE (raw, reasons) FROM movements_checked WHERE len(reasons) = 0),
shipments AS (SELECT * EXCLUDE (raw, reasons) FROM shipments_checked WHERE len(reasons) = 0),
customs AS (SELECT * EXCLUDE (raw, reasons) FROM customs_checked WHERE len(reasons) = 0),
fact AS (
    SELECT container_id, shipment_id, terminal_id, arrival_time, departure_time, dwell_hours,
           weight_kg, carrier, vessel_name, origin_port, destination_port,
           import_export, clearance_status, clearance_time
    FROM movements LEFT JOIN shipments USING (shipment_id) LEFT JOIN customs USING (container_id)
),
stays AS (
    SELECT DISTINCT container_id, terminal_id, arrival_time, departure_time, dwell_hours
    FROM movements
),
arrived_shipments AS (
    SELECT s.*, a.actual_eta
    FROM shipments s
    JOIN (SELECT shipment_id, min(arrival_time) AS actual_eta FROM movements GROUP BY ALL) a
        USING (shipment_id)
),
decisions_with_wait AS (
    SELECT c.*,
           (SELECT max(m.arrival_time) FROM movements m
            WHERE m.container_id = c.container_id AND m.arrival_time <= c.clearance_time)
               AS arrival_time
    FROM customs c
),
waits AS (
    SELECT *, date_diff('hour', arrival_time, clearance_time) AS clearance_hours
    FROM decisions_with_wait
),
released_stops AS (
    SELECT DISTINCT container_id, clearance_time AS held_at, decision AS stop_status,
           (SELECT min(r.clearance_time) FROM customs r
            WHERE r.container_id = c.container_id AND r.decision = 'CLEARED'
              AND r.clearance_time >= c.clearance_time) AS released_at
    FROM customs c WHERE decision <> 'CLEARED'
)
