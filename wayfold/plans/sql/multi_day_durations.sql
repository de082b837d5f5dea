SELECT user_id, transportation_mode, date_diff('second', start_date_time, end_date_time) AS duration
FROM activities
WHERE date_diff('day', start_date_time::DATE, end_date_time::DATE) > 0
