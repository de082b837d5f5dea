WITH successive AS (
    SELECT lower(transportation_mode) AS from_mode,
           lower(lead(transportation_mode) OVER w) AS to_mode,
           date_diff('second', end_date_time, lead(start_date_time) OVER w) AS wait_s
    FROM activities
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY start_date_time, id)
)
SELECT from_mode, to_mode, count(*) AS n_transfers, avg(wait_s) AS avg_wait_s,
       count(*) / sum(count(*)) OVER (PARTITION BY from_mode) AS share
FROM successive
WHERE from_mode IS NOT NULL AND to_mode IS NOT NULL AND wait_s BETWEEN 0 AND 1800
GROUP BY from_mode, to_mode
