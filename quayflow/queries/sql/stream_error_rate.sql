SELECT feed, time_bucket(INTERVAL 2 HOUR, landed_at) - to_hours(back) AS window_start,
       count(*) AS total_rows, count(reasons[1]) AS error_rows,
       error_rows / total_rows AS error_rate
FROM (SELECT *, unnest([0, 2, 4]) AS back FROM all_checked) GROUP BY feed, window_start
