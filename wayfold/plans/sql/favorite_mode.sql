SELECT user_id, first(mode ORDER BY n DESC, mode) AS transportation_mode
FROM (SELECT user_id, lower(transportation_mode) AS mode, count(*) AS n
    FROM activities GROUP BY ALL)
WHERE mode IS NOT NULL
GROUP BY user_id
ORDER BY user_id NULLS FIRST
