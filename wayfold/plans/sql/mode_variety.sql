SELECT user_id, count(DISTINCT lower(transportation_mode)) AS transport_count
FROM activities
GROUP BY user_id
HAVING transport_count > 0
ORDER BY transport_count DESC, user_id NULLS FIRST
LIMIT 10
