WITH medians AS (
    SELECT terminal_id, list(weight_kg ORDER BY weight_kg)[(count(*) + 1) // 2] AS median_kg
    FROM movements WHERE weight_kg IS NOT NULL GROUP BY ALL
)
SELECT container_id, shipment_id, m.terminal_id, arrival_time, weight_kg, median_kg,
       CASE WHEN weight_kg <= 0 THEN 'NOT_POSITIVE'
            WHEN weight_kg::HUGEINT < (median_kg::HUGEINT + 9) // 10 THEN 'LOW'
            WHEN (weight_kg::HUGEINT + 2) // 3 > median_kg::HUGEINT THEN 'HIGH' END AS flag
FROM movements m JOIN medians d ON m.terminal_id IS NOT DISTINCT FROM d.terminal_id
WHERE flag IS NOT NULL
