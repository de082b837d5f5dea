-- uses: label_rows, loadable_files
WITH tracks AS (
    SELECT user_id, start_date_time AS starts, end_date_time AS ends FROM activities
    UNION ALL SELECT user_id, start_date_time, end_date_time FROM loadable_files
)
SELECT user_id, line_no,
       CASE WHEN line_no < max(line_no) OVER (PARTITION BY user_id, start_date_time, end_date_time)
                THEN 'superseded'
            WHEN EXISTS (FROM tracks t WHERE t.user_id = l.user_id
                         AND starts = start_date_time AND ends = end_date_time) THEN 'exact'
            WHEN end_date_time < start_date_time THEN 'reversed'
            WHEN EXISTS (FROM tracks t WHERE t.user_id = l.user_id AND starts <= ends
                         AND starts <= end_date_time AND start_date_time <= ends) THEN 'overlap'
            ELSE 'no_track' END AS status
FROM label_rows l
WHERE reason IS NULL
