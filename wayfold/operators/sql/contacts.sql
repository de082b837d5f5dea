-- Each two located points of different users within 30 seconds and 50 metres.
-- uses: located_points
WITH fixes AS (
    SELECT p.*, a.user_id, date_trunc('minute', date_time) AS minute_start
    FROM located_points p JOIN activities a ON a.id = p.activity_id
)
SELECT a.id AS point_a, b.id AS point_b, a.user_id AS user_a, b.user_id AS user_b,
       a.activity_id AS activity_a, b.activity_id AS activity_b,
       abs(date_diff('second', a.date_time, b.date_time)) AS seconds_apart,
       greatest(a.date_time, b.date_time) AS contact_time,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))
           AS distance_m
FROM (SELECT *, unnest([-1, 0, 1]) AS minutes_on FROM fixes) a
JOIN fixes b ON b.minute_start = a.minute_start + to_minutes(minutes_on)
WHERE a.user_id < b.user_id AND seconds_apart <= 30 AND distance_m <= 50
