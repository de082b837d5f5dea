SELECT user_id AS id, user_id IN (SELECT trim(line, E' \t\r') FROM labeled_ids) AS has_labels
FROM user_dirs
