-- uses: daily_distance
SELECT transportation_mode,
       first(user_id ORDER BY round(distance_km, 6) DESC, user_id NULLS FIRST) AS user_id,
       max(distance_km) AS max_distance
FROM daily_distance
WHERE transportation_mode IS NOT NULL
GROUP BY transportation_mode
ORDER BY max_distance DESC, transportation_mode
