WITH forward AS (SELECT * FROM activities WHERE start_date_time < end_date_time)
SELECT a.id AS activity_id, a.user_id, count(*) AS n_overlaps
FROM forward a
JOIN forward b ON b.user_id = a.user_id AND b.id <> a.id
WHERE a.start_date_time < b.end_date_time AND b.start_date_time < a.end_date_time
GROUP BY ALL
