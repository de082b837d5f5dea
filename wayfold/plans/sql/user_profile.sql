-- uses: located_points
WITH habits AS (
    SELECT user_id, count(*) AS n_activities, count(DISTINCT lower(transportation_mode)) AS n_modes
    FROM activities GROUP BY user_id
), recorded AS (
    SELECT user_id, count(*) AS n_points, count(DISTINCT date_time::DATE) AS n_active_days
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id GROUP BY user_id
), spread AS (
    SELECT user_id, round(6371 * sqrt(var_pop(cos(radians(lat)) * cos(radians(lon)))
                                      + var_pop(cos(radians(lat)) * sin(radians(lon)))
                                      + var_pop(sin(radians(lat)))), 3) AS gyration_km
    FROM located_points p JOIN activities a ON a.id = p.activity_id GROUP BY user_id
)
SELECT u.id AS user_id, has_labels, coalesce(n_activities, 0) AS n_activities,
       coalesce(n_modes, 0) AS n_modes, coalesce(n_points, 0) AS n_points,
       coalesce(n_active_days, 0) AS n_active_days, gyration_km
FROM track_users u
LEFT JOIN habits h ON h.user_id = u.id
LEFT JOIN recorded r ON r.user_id = u.id
LEFT JOIN spread s ON s.user_id = u.id
