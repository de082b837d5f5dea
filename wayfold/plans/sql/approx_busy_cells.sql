-- uses: located_points
SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, count(*) AS approx_points,
       (SELECT count(*) FROM located_points) AS total_points
FROM located_points
GROUP BY cell_y, cell_x
HAVING count(*) * 2000 >= (SELECT count(*) FROM located_points)
