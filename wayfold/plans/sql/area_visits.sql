-- uses: located_points
WITH measured AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - 46.25) / 2) ^ 2
                  + cos(radians(46.25)) * cos(radians(lat)) * sin(radians(lon - 63.75) / 2) ^ 2)))
                      AS metres
    FROM located_points
)
SELECT activity_id, user_id, count(*) AS n_points, min(date_time) AS first_time,
       max(date_time) AS last_time, min(metres) AS nearest_m
FROM measured p JOIN activities a ON a.id = p.activity_id
WHERE metres <= 2000
GROUP BY activity_id, user_id
