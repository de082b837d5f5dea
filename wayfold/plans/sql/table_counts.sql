SELECT 'track_users' AS table_name, count(*) AS n_rows FROM track_users
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'trackpoints', count(*) FROM trackpoints
