-- uses: segments
WITH points AS (
    SELECT p.activity_id, p.seq, p.date_time, CASE WHEN elapsed_s < 360 THEN distance_km END AS km,
           1 + count(*) FILTER (elapsed_s >= 360) OVER (PARTITION BY p.activity_id ORDER BY p.seq)
               AS piece
    FROM trackpoints p LEFT JOIN segments s ON s.activity_id = p.activity_id AND s.seq + 1 = p.seq
    WHERE p.activity_id IS NOT NULL
)
SELECT activity_id, piece::INT AS piece_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS n_points, arg_min(date_time, seq) AS start_date_time,
       arg_max(date_time, seq) AS end_date_time, coalesce(sum(km), 0) AS distance_km
FROM points
GROUP BY activity_id, piece
