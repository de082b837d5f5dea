-- uses: track_ends
WITH days AS (
    SELECT user_id, first([origin_y, origin_x] ORDER BY start_date_time, id) AS morning,
           last([dest_y, dest_x] ORDER BY start_date_time, id) AS evening
    FROM track_ends JOIN activities ON id = activity_id
    WHERE user_id IS NOT NULL
    GROUP BY user_id, start_date_time::DATE
), votes AS (
    SELECT user_id, cell, count(*) AS n, sum(count(*)) OVER (PARTITION BY user_id) AS n_all
    FROM (SELECT user_id, unnest([morning, evening]) AS cell FROM days)
    GROUP BY user_id, cell
)
SELECT user_id, cell[1] AS cell_y, cell[2] AS cell_x, (n_all // 2)::BIGINT AS n_days,
       n / n_all AS share
FROM votes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, cell) = 1
