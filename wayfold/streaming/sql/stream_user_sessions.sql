WITH paused AS (
    SELECT user_id, activity_id, date_time,
           date_time - lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time) AS pause
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 360 SECOND)
                  OVER (PARTITION BY user_id ORDER BY date_time) AS session_no
    FROM paused
)
SELECT user_id, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS n_points, count(DISTINCT activity_id) AS n_activities
FROM numbered
GROUP BY user_id, session_no
