-- uses: loadable_files, read_label_files
SELECT user_id, file_name, row_number() OVER (ORDER BY user_id, file_name) AS id,
       transportation_mode, start_date_time, end_date_time
FROM loadable_files LEFT JOIN read_label_files USING (user_id, start_date_time, end_date_time)
