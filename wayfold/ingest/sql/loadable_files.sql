-- The track files that become activities.
-- uses: data_lines
SELECT user_id, file_name, arrived_at, count(*) AS n_points,
       arg_min(date_time, line_no) AS start_date_time, arg_max(date_time, line_no) AS end_date_time,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM data_lines JOIN track_files USING (user_id, file_name)
GROUP BY ALL
HAVING count(*) <= 2500 AND count(reason) = 0
