WITH labeled AS (
    SELECT date_trunc('month', start_date_time)::DATE AS month, lower(transportation_mode) AS mode,
           user_id, greatest(date_diff('second', start_date_time, end_date_time), 0) AS seconds,
           count(*) OVER () AS n_all,
           count(*) OVER (PARTITION BY date_trunc('month', start_date_time)) AS n_in_month
    FROM activities WHERE transportation_mode IS NOT NULL
), levels AS (
    SELECT 'month_mode' AS level, month, mode, user_id, seconds, n_in_month AS whole FROM labeled
    UNION ALL SELECT 'month', month, NULL, user_id, seconds, n_all FROM labeled
    UNION ALL SELECT 'mode', NULL, mode, user_id, seconds, n_all FROM labeled
    UNION ALL SELECT 'all', NULL, NULL, user_id, seconds, n_all FROM labeled
)
SELECT level, month, mode AS transportation_mode, count(*) AS n_activities,
       count(DISTINCT user_id) AS n_users, sum(seconds)::BIGINT AS total_s,
       count(*) / whole AS share
FROM levels
GROUP BY level, month, mode, whole
