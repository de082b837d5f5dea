-- uses: segments
SELECT user_id, lower(transportation_mode) AS transportation_mode, from_time::DATE AS travel_date,
       count(*) AS n_segments, sum(distance_km) AS distance_km
FROM segments JOIN activities ON id = activity_id
WHERE distance_km IS NOT NULL
GROUP BY ALL
