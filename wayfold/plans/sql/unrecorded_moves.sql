-- uses: located_points
WITH tracks AS (
    SELECT activity_id, user_id, start_date_time AS began,
           greatest(start_date_time, end_date_time) AS ended,
           arg_min({lat: lat, lon: lon}, seq) AS origin, arg_max({lat: lat, lon: lon}, seq) AS dest
    FROM located_points p JOIN activities a ON a.id = p.activity_id
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), trips AS (
    FROM tracks QUALIFY activity_id = min(activity_id) OVER (PARTITION BY user_id, began, ended)
), successive AS (
    SELECT *, max({ended: ended, began: began, id: activity_id, lat: dest.lat, lon: dest.lon})
                  OVER earlier AS left_off
    FROM trips
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT user_id, left_off.id AS previous_id, activity_id,
       date_diff('second', left_off.ended, began) AS pause_s,
       2 * 6370.986 * asin(sqrt(least(1, sin(radians(origin.lat - left_off.lat) / 2) ^ 2
           + cos(radians(left_off.lat)) * cos(radians(origin.lat))
           * sin(radians(origin.lon - left_off.lon) / 2) ^ 2))) AS distance_km,
       distance_km > 1 + 1000 * pause_s / 3600 AS is_impossible
FROM successive
WHERE pause_s >= 0 AND distance_km > 1
