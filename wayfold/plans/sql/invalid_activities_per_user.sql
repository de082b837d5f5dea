-- uses: time_gaps
SELECT user_id, count(DISTINCT activity_id) AS invalid_activities FROM time_gaps GROUP BY user_id
