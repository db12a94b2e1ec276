WITH ids(link, feed, ref_id, reasons) AS (
    SELECT 1, 'MOVEMENT', shipment_id, reasons FROM movements_checked
    UNION ALL SELECT 1, 'SHIPMENT', shipment_id, reasons FROM shipments_checked
    UNION ALL SELECT 2, 'MOVEMENT', container_id, reasons FROM movements_checked
    UNION ALL SELECT 2, 'CUSTOMS', container_id, reasons FROM customs_checked
),
clean_ids AS (
    SELECT link, feed, ref_id, count(*) AS row_count,
           if(feed = 'MOVEMENT', ['SHIPMENT', 'CUSTOMS'][link], 'MOVEMENT') AS partner
    FROM ids WHERE len(reasons) = 0 GROUP BY ALL
)
SELECT feed || '_WITHOUT_' || partner AS kind, ref_id, row_count,
       EXISTS (FROM ids WHERE link = c.link AND feed = partner AND ref_id = c.ref_id)
           AS in_quarantine
FROM clean_ids c
WHERE NOT EXISTS (
    FROM ids WHERE link = c.link AND feed = partner AND ref_id = c.ref_id AND len(reasons) = 0)
