WITH records AS (
    SELECT 'movements' AS feed, source_file, landed_at,
           to_json([*COLUMNS(* EXCLUDE (source_file, landed_at))])::VARCHAR AS record
    FROM movements_text
    UNION ALL SELECT 'shipments', source_file, landed_at,
           to_json([*COLUMNS(* EXCLUDE (source_file, landed_at))])::VARCHAR FROM shipments_text
    UNION ALL SELECT 'customs', source_file, landed_at,
           to_json([*COLUMNS(* EXCLUDE (source_file, landed_at))])::VARCHAR FROM customs_text
),
files AS (
    SELECT feed, source_file, min(landed_at) AS landed, list(record ORDER BY record) AS content
    FROM records GROUP BY ALL
)
SELECT feed, source_file,
       first(source_file) OVER (PARTITION BY feed, content ORDER BY landed, source_file)
           AS original_file,
       len(content) AS row_count
FROM files QUALIFY source_file <> original_file
