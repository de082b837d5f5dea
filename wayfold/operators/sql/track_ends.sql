-- The first and last located point of each track, and their map cells.
-- uses: located_points
SELECT activity_id, count(*) AS n_located,
       arg_max(lat, seq) AS dest_lat, arg_max(lon, seq) AS dest_lon,
       floor(arg_min(lat, seq) * 100)::INT AS origin_y,
       floor(arg_min(lon, seq) * 100)::INT AS origin_x,
       floor(arg_max(lat, seq) * 100)::INT AS dest_y,
       floor(arg_max(lon, seq) * 100)::INT AS dest_x
FROM located_points
WHERE activity_id IS NOT NULL
GROUP BY activity_id
