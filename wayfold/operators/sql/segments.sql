-- Each two points of a track numbered n and n + 1.
SELECT a.activity_id, a.seq, a.date_time AS from_time, b.date_time AS to_time,
       a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
       date_diff('second', a.date_time, b.date_time) AS elapsed_s,
       CASE WHEN abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(b.lat) <= 90 AND abs(b.lon) <= 180
            THEN 2 * 6370.986 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
                 + cos(radians(a.lat)) * cos(radians(b.lat))
                     * sin(radians(b.lon - a.lon) / 2) ^ 2)))
       END AS distance_km
FROM trackpoints a
JOIN trackpoints b ON b.activity_id = a.activity_id AND b.seq = a.seq::BIGINT + 1
