SELECT feed, file_path, (SELECT min(cycle) FROM cycles WHERE landed_at <= landed_by) AS cycle,
       if(well_formed, 'LOADED', 'REJECTED') AS outcome, if(well_formed, records, 0) AS rows_loaded
FROM file_verdicts
