-- uses: label_rows
SELECT user_id, start_date_time, end_date_time,
       arg_max(transportation_mode, line_no) AS transportation_mode, max(line_no) AS line_no,
       count(*) AS n_lines
FROM label_rows
WHERE reason IS NULL
GROUP BY ALL
