WITH names AS (
    SELECT 'movements' AS feed, column_name FROM (DESCRIBE movements_raw)
    UNION ALL SELECT 'shipments', column_name FROM (DESCRIBE shipments_raw)
    UNION ALL SELECT 'customs', column_name FROM (DESCRIBE customs_raw)
),
cells AS (
    SELECT 'movements' AS feed, column_name, value FROM movements_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
    UNION ALL
    SELECT 'shipments', column_name, value FROM shipments_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
    UNION ALL
    SELECT 'customs', column_name, value FROM customs_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, landed_at))))
),
tops AS (
    SELECT feed, column_name, value AS top_value, count(*) AS top_rows
    FROM cells WHERE value IS NOT NULL GROUP BY feed, column_name, value
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY top_rows DESC, value) = 1
)
SELECT * FROM (
    SELECT feed, column_name, count(cells.feed) AS total_rows,
           count(cells.feed) - count(value) AS null_rows,
           count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
    FROM names LEFT JOIN cells USING (feed, column_name)
    WHERE column_name NOT IN ('source_file', 'landed_at') GROUP BY ALL
) LEFT JOIN tops USING (feed, column_name)
