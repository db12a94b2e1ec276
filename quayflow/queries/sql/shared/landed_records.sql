-- The bronze rows of the three feeds, parsed from the archived CSV files.
feed_files AS (
    SELECT feed, width, file_path, landed_at,
           regexp_replace(content, '^[^\n]*', '') AS body
    FROM landing_files
    JOIN (VALUES ('movements', 9, 'container_movement.*\.csv'),
                 ('shipments', 8, 'shipment_details.*\.csv'),
                 ('customs', 6, '.*customs_data.*\.csv')) patterns(feed, width, pattern)
        ON regexp_full_match(file_path, pattern)
),
file_lines AS (
    SELECT feed, file_path,
           regexp_replace(unnest(regexp_extract_all(body, '(?:[^"\n]|"[^"]*")*\n?')), '\r?\n$', '')
               AS line
    FROM feed_files
),
file_records AS (
    SELECT feed, file_path,
        list_transform(
            regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS texts,
        list_transform(texts, lambda text: if(text IN ('', 'NULL', 'null'), NULL, text)) AS f
    FROM file_lines WHERE line <> ''
),
file_verdicts AS (
    SELECT feed, file_path, landed_at, coalesce(records, 0) AS records,
           len(string_split(body, '"')) % 2 = 0 AS left_open,
           NOT left_open AND coalesce(narrowest = width AND widest = width, true) AS well_formed
    FROM feed_files
    LEFT JOIN (SELECT feed, file_path, count(*) AS records,
                      min(len(f)) AS narrowest, max(len(f)) AS widest
               FROM file_records GROUP BY ALL) USING (feed, file_path)
),
loaded AS (
    SELECT feed, f, texts, file_path AS source_file, landed_at
    FROM file_records JOIN file_verdicts USING (feed, file_path) WHERE well_formed
),
movements_text AS (
    SELECT f[1] AS container_id, f[2] AS shipment_id, f[3] AS terminal_id, f[4] AS arrival_time,
           f[5] AS departure_time, f[6] AS status, f[7] AS gate_id, f[8] AS crane_id,
           f[9] AS weight, source_file, landed_at
    FROM loaded WHERE feed = 'movements'
),
shipments_text AS (
    SELECT f[1] AS shipment_id, f[2] AS vessel_name, f[3] AS carrier, f[4] AS origin_port,
           f[5] AS destination_port, f[6] AS eta, f[7] AS etd, f[8] AS voyage_no,
           source_file, landed_at
    FROM loaded WHERE feed = 'shipments'
),
customs_text AS (
    SELECT f[1] AS container_id, f[2] AS import_export, f[3] AS clearance_status,
           f[4] AS clearance_time, f[5] AS officer_id, f[6] AS tariff_code, source_file, landed_at
    FROM loaded WHERE feed = 'customs'
),
first_cycle AS (SELECT false AS backfills)
