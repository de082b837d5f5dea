WITH grouped AS (
    SELECT id, min(id) OVER (
        PARTITION BY user_id, lower(transportation_mode), start_date_time, end_date_time
    ) AS kept_id
    FROM activities
)
SELECT g.id AS activity_id, kept_id, count(p.id) AS n_points_removed
FROM grouped g LEFT JOIN trackpoints p ON p.activity_id = g.id
WHERE g.id <> kept_id
GROUP BY g.id, kept_id
