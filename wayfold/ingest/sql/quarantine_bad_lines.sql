-- uses: data_lines, label_rows
SELECT 'Data/' || user_id || '/Trajectory/' || file_name AS path, line_no, reason, text AS line
FROM data_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'Data/' || user_id || '/labels.txt', line_no, reason, text
FROM label_rows WHERE reason IS NOT NULL
