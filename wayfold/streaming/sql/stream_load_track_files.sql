-- uses: loadable_files, read_label_files
SELECT user_id, file_name, n_points, start_date_time, end_date_time, transportation_mode
FROM loadable_files LEFT JOIN read_label_files USING (user_id, start_date_time, end_date_time)
