SELECT CASE WHEN regexp_matches(tariff_code, '^[0-9]{2}') THEN tariff_code[:2] END AS chapter,
       upper(replace(import_export, 'ß', 'SS')) AS direction,
       count(DISTINCT container_id) AS containers,
       count(DISTINCT container_id) FILTER (decision = 'HOLD') AS held,
       count(DISTINCT container_id) FILTER (decision = 'SCAN_REQUIRED') AS scanned,
       count(DISTINCT container_id) FILTER (decision <> 'CLEARED') / containers AS inspection_rate
FROM customs GROUP BY chapter, direction
