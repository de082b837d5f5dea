-- uses: track_ends
SELECT origin_y, origin_x, dest_y, dest_x, count(*) AS n_trips, count(DISTINCT user_id) AS n_users,
       median(date_diff('second', start_date_time, end_date_time)::DOUBLE) AS median_duration_s
FROM track_ends JOIN activities ON id = activity_id
WHERE n_located >= 2
GROUP BY ALL
