-- uses: favorite_mode
SELECT a.user_id, count(*) AS n_activities, count(DISTINCT lower(a.transportation_mode)) AS n_modes,
       f.transportation_mode AS favorite_mode, max(end_date_time) AS last_end
FROM activities a LEFT JOIN favorite_mode f ON f.user_id IS NOT DISTINCT FROM a.user_id
GROUP BY a.user_id, f.transportation_mode
