-- uses: segments, track_climbs, located_points
SELECT a.id AS activity_id, user_id,
       (SELECT count(*) FROM trackpoints WHERE activity_id = a.id) AS n_points,
       date_diff('second', start_date_time, end_date_time) AS duration_s,
       (SELECT coalesce(sum(distance_km), 0) FROM segments WHERE activity_id = a.id) AS distance_km,
       (SELECT max(elapsed_s) FROM segments WHERE activity_id = a.id) AS max_gap_s,
       coalesce(altitude_gain, 0) AS altitude_gain, min_lat, max_lat, min_lon, max_lon
FROM activities a
LEFT JOIN track_climbs c ON c.activity_id = a.id
LEFT JOIN (
    SELECT activity_id, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon,
           max(lon) AS max_lon
    FROM located_points GROUP BY activity_id
) b ON b.activity_id = a.id
