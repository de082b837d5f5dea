SELECT ((sum(n) * 20000 + count(*)) // (2 * count(*))) / 10000 AS avg_points,
       max(n) AS max_points, min(n) AS min_points
FROM (
    SELECT count(*) AS n
    FROM trackpoints p JOIN activities a ON a.id = p.activity_id GROUP BY a.user_id
)
