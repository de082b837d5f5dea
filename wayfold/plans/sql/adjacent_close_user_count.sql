-- uses: global_previous_point
SELECT count(DISTINCT user_id) AS user_count FROM global_previous_point WHERE is_close
