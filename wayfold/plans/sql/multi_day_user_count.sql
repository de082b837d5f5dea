-- uses: multi_day_durations
SELECT count(DISTINCT user_id) AS user_count FROM multi_day_durations
