-- uses: label_rows
SELECT p.id AS point_id, a.user_id, count(*) AS n_labels, max(line_no) AS line_no,
       arg_max(l.transportation_mode, line_no) AS transportation_mode
FROM trackpoints p
JOIN activities a ON a.id = p.activity_id
JOIN label_rows l
  ON l.user_id = a.user_id AND date_time BETWEEN l.start_date_time AND l.end_date_time
WHERE reason IS NULL
GROUP BY p.id, a.user_id
