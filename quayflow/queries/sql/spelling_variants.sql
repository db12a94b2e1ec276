WITH cells(feed, column_name, variant) AS (
    SELECT 'movements', 'terminal_id', terminal_id FROM movements
    UNION ALL SELECT 'shipments', 'carrier', carrier FROM shipments
    UNION ALL SELECT 'shipments', 'origin_port', origin_port FROM shipments
    UNION ALL SELECT 'shipments', 'destination_port', destination_port FROM shipments
    UNION ALL SELECT 'customs', 'import_export', import_export FROM customs
    UNION ALL SELECT 'customs', 'clearance_status', clearance_status FROM customs
)
SELECT *, first(variant) OVER w AS usual, first(variant_rows) OVER w AS usual_rows
FROM (SELECT *, count(*) AS variant_rows FROM cells GROUP BY ALL)
WINDOW w AS (
    PARTITION BY feed, column_name, upper(replace(trim(variant, ' '), 'ß', 'SS'))
    ORDER BY variant_rows DESC, variant)
QUALIFY variant <> usual
