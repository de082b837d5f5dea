-- uses: located_points
WITH steps AS (
    SELECT activity_id, seq, lat, lon, lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon,
           coalesce(abs(lon - from_lon) > 180, false) AS crosses
    FROM located_points
    WINDOW track AS (PARTITION BY activity_id ORDER BY seq)
), numbered AS (
    SELECT *, 1 + sum(crosses::INT) OVER (PARTITION BY activity_id ORDER BY seq) AS part,
           180.0 * sign(from_lon) AS edge_lon, lon + 2 * edge_lon - from_lon AS width,
           if(width = 0, from_lat, from_lat + (lat - from_lat) * (edge_lon - from_lon) / width) AS edge_lat
    FROM steps
), positions AS (
    SELECT activity_id, part, 2 * seq::BIGINT AS place, lon, lat FROM numbered
    UNION ALL SELECT activity_id, part - 1, 2 * seq::BIGINT - 1, edge_lon, edge_lat FROM numbered WHERE crosses
    UNION ALL SELECT activity_id, part, 2 * seq::BIGINT - 1, -edge_lon, edge_lat FROM numbered WHERE crosses
)
SELECT activity_id, part::INT AS part_no, user_id, transportation_mode, start_date_time, end_date_time,
       count(*) AS n_positions, arg_min(lon, place) AS first_lon, arg_min(lat, place) AS first_lat,
       arg_max(lon, place) AS last_lon, arg_max(lat, place) AS last_lat
FROM positions JOIN activities ON id = activity_id
GROUP BY ALL
HAVING count(*) > 1
