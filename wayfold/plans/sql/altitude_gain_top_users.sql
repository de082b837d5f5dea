-- uses: track_climbs
SELECT user_id, sum(altitude_gain)::BIGINT AS altitude_gain
FROM track_climbs JOIN activities ON id = activity_id
WHERE user_id IS NOT NULL
GROUP BY user_id
ORDER BY 2 DESC, user_id
LIMIT 15
