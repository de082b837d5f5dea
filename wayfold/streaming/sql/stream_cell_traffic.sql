-- uses: located_points
SELECT time_bucket(INTERVAL 30 MINUTE, date_time) - to_minutes(earlier) AS window_start,
       floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, count(*) AS n_points,
       count(DISTINCT activity_id) AS n_activities
FROM (SELECT *, unnest([0, 30]) AS earlier FROM located_points)
GROUP BY ALL
