SELECT user_id, count(*) AS n_activities
FROM activities
GROUP BY user_id
ORDER BY n_activities DESC, user_id NULLS FIRST
LIMIT 15
