-- uses: segments
SELECT activity_id, seq, from_time::DATE AS travel_date, elapsed_s,
       trunc(elapsed_s / 60)::BIGINT AS elapsed_min, distance_km,
       CASE WHEN elapsed_s > 0 THEN distance_km / (elapsed_s / 3600) END AS speed_kmh
FROM segments
