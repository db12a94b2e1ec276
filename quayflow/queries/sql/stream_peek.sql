SELECT feed, if(landed_at > TIMESTAMP '2024-03-30 12:00:00', 'type', 'split') AS hop,
       count(*) AS pending_rows, min(landed_at) AS oldest_landed_at
FROM all_checked WHERE landed_at > TIMESTAMP '2024-03-29 12:00:00' GROUP BY ALL
