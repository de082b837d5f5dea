WITH tracks AS (
    SELECT activity_id, user_id, list(row(date_time, lat, lon, altitude) ORDER BY seq) AS track
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id
    GROUP BY activity_id, user_id
)
SELECT activity_id, user_id, min(activity_id) OVER w AS original_id, count(*) OVER w AS group_size
FROM tracks
WINDOW w AS (PARTITION BY track)
QUALIFY group_size > 1
