-- uses: data_lines
SELECT f.user_id, f.file_name, count(l.line_no) AS n_lines, count(d.line_no) AS n_data_lines,
       count(reason) AS n_malformed,
       CASE WHEN n_data_lines = 0 THEN 'empty' WHEN n_data_lines > 2500 THEN 'oversize'
            WHEN n_malformed > 0 THEN 'malformed' ELSE 'loadable' END AS status
FROM track_files f
LEFT JOIN track_lines l USING (user_id, file_name)
LEFT JOIN data_lines d USING (user_id, file_name, line_no)
GROUP BY f.user_id, f.file_name
