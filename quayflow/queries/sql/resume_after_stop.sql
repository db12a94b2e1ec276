SELECT feed, source_file, count(*) AS raw_rows, count(*) AS typed_rows,
       count(*) FILTER (len(reasons) = 0) AS clean_rows,
       count(*) FILTER (len(reasons) > 0) AS error_rows
FROM all_checked GROUP BY ALL
