-- uses: loadable_files
WITH counted AS (
    SELECT *, row_number() OVER w AS files_so_far, (sum(n_points) OVER w)::BIGINT AS points_so_far,
           (SELECT coalesce(max(id), 0) FROM activities) AS last_activity,
           (SELECT coalesce(max(id), 0) FROM trackpoints) AS last_point
    FROM loadable_files
    WINDOW w AS (ORDER BY user_id, file_name)
)
SELECT user_id, file_name, last_activity + files_so_far AS activity_id,
       last_point + points_so_far - n_points + 1 AS first_point_id,
       last_point + points_so_far AS last_point_id
FROM counted
