SELECT feed, file_path AS source_file, if(well_formed, records, 0) AS record_count,
       CASE WHEN left_open THEN 'OPEN_QUOTE' WHEN NOT well_formed THEN 'WRONG_FIELD_COUNT' END
           AS problem
FROM file_verdicts
