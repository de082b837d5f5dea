-- The exact numbers that the job estimates.
-- uses: located_points
WITH visits AS (
    SELECT floor(lat * 10)::INT AS cell_y, floor(lon * 10)::INT AS cell_x,
           date_trunc('month', date_time)::DATE AS month, user_id, activity_id
    FROM located_points p JOIN activities a ON a.id = p.activity_id
)
SELECT cell_y, cell_x, month, count(*) AS n_points, count(DISTINCT user_id) AS n_users,
       count(DISTINCT activity_id) AS n_activities
FROM visits
GROUP BY GROUPING SETS ((cell_y, cell_x, month), (cell_y, cell_x))
