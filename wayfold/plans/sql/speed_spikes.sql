-- uses: located_points
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY seq) AS place FROM located_points
), speeds AS (
    SELECT a.activity_id, a.place, hop,
           2 * 6370.986 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))
           / (greatest(abs(date_diff('second', a.date_time, b.date_time)), 1) / 3600) AS kmh
    FROM (SELECT *, unnest([1, 2]) AS hop FROM points) a
    JOIN points b ON b.activity_id = a.activity_id AND b.place = a.place + hop
)
SELECT p.id AS point_id, p.activity_id, p.seq, came.kmh AS speed_in_kmh, went.kmh AS speed_out_kmh
FROM points p
JOIN speeds came ON came.activity_id = p.activity_id AND came.place = p.place - 1 AND came.hop = 1
JOIN speeds went ON went.activity_id = p.activity_id AND went.place = p.place AND went.hop = 1
JOIN speeds past ON past.activity_id = p.activity_id AND past.place = p.place - 1 AND past.hop = 2
WHERE came.kmh > 200 AND went.kmh > 200 AND past.kmh <= 200
