WITH landed AS (SELECT *, landed_at::DATE AS landed_date FROM all_checked),
days AS (SELECT feed, landed_date, count(*) AS day_rows FROM landed GROUP BY ALL)
SELECT feed, landed_date, reasons[1] AS error_reason, count(*) AS error_rows,
       count(DISTINCT source_file) AS files, count(*) / max(day_rows) AS error_share
FROM landed JOIN days USING (feed, landed_date) WHERE len(reasons) > 0 GROUP BY ALL
