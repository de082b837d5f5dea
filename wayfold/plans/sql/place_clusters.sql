-- uses: track_ends
WITH RECURSIVE neighbours AS (
    SELECT a.activity_id AS id, b.activity_id AS other
    FROM track_ends a JOIN track_ends b
      ON b.dest_lat BETWEEN a.dest_lat - 0.001 AND a.dest_lat + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.dest_lat - a.dest_lat) / 2) ^ 2
              + cos(radians(a.dest_lat)) * cos(radians(b.dest_lat))
              * sin(radians(b.dest_lon - a.dest_lon) / 2) ^ 2))) <= 100
), cores AS (
    SELECT id FROM neighbours GROUP BY id HAVING count(*) >= 5
), reached AS (
    SELECT id, id AS from_core FROM cores
    UNION
    SELECT other, from_core FROM reached JOIN cores USING (id) JOIN neighbours USING (id)
)
SELECT activity_id,
       CASE WHEN activity_id IN (SELECT id FROM cores) THEN 'core'
            WHEN min(from_core) IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       min(from_core) AS place_id
FROM track_ends LEFT JOIN reached ON id = activity_id
GROUP BY activity_id
