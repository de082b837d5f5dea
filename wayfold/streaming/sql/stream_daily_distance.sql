-- uses: daily_distance
SELECT user_id, travel_date, sum(n_segments)::BIGINT AS n_segments, sum(distance_km) AS distance_km
FROM daily_distance
GROUP BY user_id, travel_date
