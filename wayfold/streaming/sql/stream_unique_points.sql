SELECT DISTINCT user_id, date_time, lat, lon, altitude
FROM trackpoints p JOIN activities a ON a.id = p.activity_id
WHERE user_id IS NOT NULL
