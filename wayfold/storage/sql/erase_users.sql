WITH owned(table_name, owner) AS (
    SELECT 'track_users', id FROM track_users
    UNION ALL SELECT 'activities', user_id FROM activities
    UNION ALL SELECT 'trackpoints', user_id FROM trackpoints LEFT JOIN activities a ON a.id = activity_id
    UNION ALL SELECT 'user_dirs', user_id FROM user_dirs
    UNION ALL SELECT 'labeled_ids', trim(line, E' \t\r') FROM labeled_ids
    UNION ALL SELECT 'track_files', user_id FROM track_files
    UNION ALL SELECT 'track_lines', user_id FROM track_lines
    UNION ALL SELECT 'label_lines', user_id FROM label_lines
), judged AS (
    SELECT table_name, coalesce(owner IN ('00000003', '00000004', 'guest 00000011'), false) AS goes
    FROM owned
)
SELECT table_name, count(*) FILTER (goes) AS n_erased, count(*) FILTER (NOT goes) AS n_kept
FROM unnest(['track_users', 'activities', 'trackpoints', 'user_dirs', 'labeled_ids', 'track_files',
             'track_lines', 'label_lines']) listed(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
