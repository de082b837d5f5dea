-- uses: contacts, located_points
WITH sizes AS (SELECT activity_id, count(*) AS n FROM located_points GROUP BY activity_id)
SELECT activity_a, activity_b, user_a, user_b,
       count(DISTINCT point_a) / a.n AS share_a, count(DISTINCT point_b) / b.n AS share_b
FROM contacts
JOIN sizes a ON a.activity_id = activity_a
JOIN sizes b ON b.activity_id = activity_b
GROUP BY activity_a, activity_b, user_a, user_b, a.n, b.n
HAVING share_a >= 0.5 AND share_b >= 0.5
