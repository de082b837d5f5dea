SELECT p.id AS point_id, row_number() OVER (ORDER BY date_time, activity_id, seq) AS position,
       user_id, transportation_mode, date_time, lat, lon, altitude
FROM trackpoints p JOIN activities a ON a.id = p.activity_id
