WITH rules(feed, rule_name) AS (
    SELECT 'movements', unnest(['MISSING_CONTAINER_ID', 'INVALID_ARRIVAL_TIME',
                                'INVALID_DEPARTURE_TIME', 'NEGATIVE_DWELL_TIME', 'UNKNOWN'])
    UNION ALL
    SELECT 'shipments', unnest(['MISSING_SHIPMENT_ID', 'INVALID_ETA', 'INVALID_ETD',
                                'ETD_BEFORE_ETA'])
    UNION ALL
    SELECT 'customs', unnest(['MISSING_CONTAINER_ID', 'INVALID_CLEARANCE_TIME',
                              'MISSING_CLEARANCE', 'UNKNOWN_CLEARANCE_STATUS'])
)
SELECT feed, rule_name, count(reasons) AS failed_rows,
       count(*) FILTER (reasons[1] = rule_name) AS first_rows,
       count(*) FILTER (len(reasons) = 1) AS only_rows
FROM rules
LEFT JOIN (SELECT feed, reasons, unnest(reasons) AS rule_name FROM all_checked)
    USING (feed, rule_name)
GROUP BY feed, rule_name
