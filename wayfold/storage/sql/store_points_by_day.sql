SELECT date_time::DATE AS point_date, count(*) AS n_points,
       count(DISTINCT activity_id) AS n_activities,
       count(*) - count(altitude) AS n_null_altitude, min(date_time) AS first_time,
       max(date_time) AS last_time
FROM trackpoints
GROUP BY point_date
