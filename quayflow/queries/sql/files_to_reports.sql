SELECT 'avg_dwell_by_carrier' AS report, carrier AS group_value, count(*) AS fact_rows,
       avg(dwell_hours) AS avg_dwell_hours
FROM fact GROUP BY carrier
UNION ALL
SELECT 'containers_per_terminal', terminal_id, count(*), NULL FROM fact GROUP BY terminal_id
UNION ALL
SELECT 'clearance_status_counts', clearance_status, count(*), NULL
FROM fact GROUP BY clearance_status
