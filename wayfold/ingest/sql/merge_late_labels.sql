-- uses: read_label_files
SELECT id AS activity_id, a.transportation_mode AS old_mode,
       coalesce(l.transportation_mode, a.transportation_mode) AS transportation_mode,
       CASE WHEN line_no IS NULL THEN 'no_label' WHEN old_mode IS NULL THEN 'filled'
            WHEN old_mode = l.transportation_mode THEN 'same' ELSE 'changed' END AS action
FROM activities a LEFT JOIN read_label_files l USING (user_id, start_date_time, end_date_time)
