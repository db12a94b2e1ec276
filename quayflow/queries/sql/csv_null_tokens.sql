WITH names(feed, column_names) AS (
    SELECT 'movements', list(column_name)[:-3] FROM (DESCRIBE movements_raw)
    UNION ALL SELECT 'shipments', list(column_name)[:-3] FROM (DESCRIBE shipments_raw)
    UNION ALL SELECT 'customs', list(column_name)[:-3] FROM (DESCRIBE customs_raw)
)
SELECT feed, column_name, token, count(*) AS fields
FROM (SELECT feed, unnest(column_names) AS column_name, unnest(texts) AS token
      FROM loaded JOIN names USING (feed))
WHERE token IN ('', 'NULL', 'null') GROUP BY ALL
