-- uses: located_points
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS n_points,
       count(DISTINCT activity_id) AS n_activities, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM located_points) p
LEFT JOIN activities a ON a.id = p.activity_id
GROUP BY ALL
