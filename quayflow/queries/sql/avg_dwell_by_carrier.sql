SELECT carrier, avg(dwell_hours) AS avg_dwell_hours FROM fact GROUP BY ALL
