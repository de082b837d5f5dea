SELECT DISTINCT user_id, lower(transportation_mode) AS transportation_mode, start_date_time,
       end_date_time
FROM activities a
QUALIFY count(*) OVER (
    PARTITION BY user_id, lower(a.transportation_mode), start_date_time, end_date_time
) > 1
