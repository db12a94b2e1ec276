SELECT *, date_diff('hour', held_at, coalesce(released_at, TIMESTAMP '2024-03-31 12:00:00'))
              AS hours_waited
FROM released_stops WHERE hours_waited > 24
