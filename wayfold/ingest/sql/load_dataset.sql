-- uses: load_users, loadable_files, read_label_files
SELECT u.id AS user_id, has_labels, count(file_name) AS n_activities,
       count(transportation_mode) AS n_labeled, coalesce(sum(n_points), 0)::BIGINT AS n_points,
       min(start_date_time) AS first_start, max(end_date_time) AS last_end
FROM loadable_files f
LEFT JOIN read_label_files USING (user_id, start_date_time, end_date_time)
RIGHT JOIN load_users u ON u.id = f.user_id
GROUP BY u.id, has_labels
