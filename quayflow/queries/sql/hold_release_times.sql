SELECT container_id, min(held_at) AS held_from, released_at, count(*) AS stops,
       bool_or(stop_status = 'SCAN_REQUIRED') AS scanned,
       date_diff('hour', held_from, released_at) AS hours_held
FROM released_stops GROUP BY container_id, released_at
