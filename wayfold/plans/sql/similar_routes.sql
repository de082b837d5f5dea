-- All similar pairs. The job may miss a few of those whose routes are not equal.
-- uses: located_points
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS n
    FROM (SELECT DISTINCT activity_id, floor(lat * 1000) AS y, floor(lon * 1000) AS x
        FROM located_points)
    QUALIFY n >= 10
)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM cells a JOIN cells b ON b.y = a.y AND b.x = a.x AND a.activity_id < b.activity_id
GROUP BY a.activity_id, b.activity_id, a.n, b.n
HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
