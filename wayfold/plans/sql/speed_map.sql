-- uses: segments
SELECT floor(from_lat * 100)::INT AS cell_y, floor(from_lon * 100)::INT AS cell_x,
       lower(transportation_mode) AS transportation_mode,
       count(DISTINCT activity_id) AS n_activities, count(*) AS n_segments,
       sum(elapsed_s)::BIGINT AS total_s,
       median(round(distance_km * 3600 / elapsed_s, 1)) AS speed_kmh
FROM segments JOIN activities ON id = activity_id
WHERE transportation_mode IS NOT NULL AND elapsed_s BETWEEN 1 AND 359 AND distance_km IS NOT NULL
GROUP BY 1, 2, 3
