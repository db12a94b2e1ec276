WITH moments AS (
    SELECT terminal_id, crane_id, arrival_time, count(DISTINCT container_id) AS n
    FROM movements WHERE terminal_id IS NOT NULL AND crane_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, arrival_time > lag(arrival_time) OVER w + INTERVAL 30 MINUTE AS after_break
    FROM moments WINDOW w AS (PARTITION BY terminal_id, crane_id ORDER BY arrival_time)
),
spells AS (
    SELECT *, count(*) FILTER (after_break) OVER w AS spell
    FROM gaps WINDOW w AS (PARTITION BY terminal_id, crane_id ORDER BY arrival_time)
)
SELECT terminal_id, crane_id, min(arrival_time) AS spell_start, max(arrival_time) AS spell_end,
       sum(n)::BIGINT AS lifts,
       3600 * lifts / nullif(date_diff('second', spell_start, spell_end), 0) AS lifts_per_hour
FROM spells GROUP BY terminal_id, crane_id, spell
