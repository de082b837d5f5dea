-- uses: loadable_files, data_lines
SELECT user_id, file_name,
       (row_number() OVER (PARTITION BY user_id, file_name ORDER BY line_no) - 1)::INT AS seq,
       row_number() OVER (ORDER BY user_id, file_name, line_no) AS id,
       dense_rank() OVER (ORDER BY user_id, file_name) AS activity_id,
       try_cast(f[1] AS DOUBLE) AS lat, try_cast(f[2] AS DOUBLE) AS lon,
       round(try_cast(f[4] AS DECIMAL(38, 28)))::INT AS altitude,
       try_cast(f[5] AS DOUBLE) AS date_days, date_time
FROM data_lines JOIN loadable_files USING (user_id, file_name)
