WITH points AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(date_time) OVER w AS previous_time,
           date_diff('second', TIMESTAMP '1899-12-30', date_time) - date_days * 86400 AS drift_s
    FROM trackpoints
    WINDOW w AS (PARTITION BY activity_id ORDER BY seq)
)
SELECT a.id AS activity_id, count(p.id) AS n_points,
       count(p.id) FILTER (lat IS NULL OR lon IS NULL) AS n_null_position,
       count(lat + lon) FILTER (abs(lat) > 90 OR abs(lon) > 180) AS n_out_of_range,
       count(p.id) FILTER (altitude IS NULL OR altitude = -777) AS n_no_altitude,
       count(*) FILTER (abs(drift_s) > 1.5) AS n_day_mismatch,
       count(*) FILTER (seq > previous_seq + 1) AS n_holes,
       count(*) FILTER (date_time < previous_time) AS n_backward,
       start_date_time = arg_min(date_time, seq) AND end_date_time = arg_max(date_time, seq)
           AS bounds_match
FROM activities a LEFT JOIN points p ON p.activity_id = a.id
GROUP BY a.id, start_date_time, end_date_time
