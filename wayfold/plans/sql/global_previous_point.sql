WITH ordered AS (
    SELECT p.id AS point_id, user_id, lag(p.id) OVER everyone AS previous_point_id,
           lag(user_id) OVER everyone AS previous_user,
           sin(radians(lat - lag(lat) OVER everyone) / 2) ^ 2
               + cos(radians(lag(lat) OVER everyone)) * cos(radians(lat))
               * sin(radians(lon - lag(lon) OVER everyone) / 2) ^ 2 AS term,
           CASE WHEN user_id IS NOT NULL
               THEN date_diff('second', lag(date_time) OVER own, date_time)
           END AS own_gap_s
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id
    WINDOW everyone AS (ORDER BY date_time, activity_id, seq),
           own AS (PARTITION BY user_id ORDER BY date_time, activity_id, seq)
)
SELECT point_id, user_id, previous_point_id,
       CASE WHEN term IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(greatest(term, 0), 1))) END
           AS distance_km,
       own_gap_s,
       coalesce(distance_km <= 50 AND own_gap_s <= 30
                AND user_id IS DISTINCT FROM previous_user, false) AS is_close
FROM ordered
