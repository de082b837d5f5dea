-- uses: located_points
WITH RECURSIVE entries AS (
    SELECT activity_id, user_id, seq, floor(lat * 100)::INT || ',' || floor(lon * 100)::INT AS cell
    FROM located_points JOIN activities a ON a.id = activity_id
    WHERE user_id IS NOT NULL
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY activity_id ORDER BY seq)
), routes AS (
    SELECT activity_id, user_id, list(cell ORDER BY seq) AS cells FROM entries GROUP BY ALL
), paths(activity_id, user_id, route, start, n) AS (
    SELECT activity_id, user_id, cells, unnest(generate_series(1, len(cells))), 2 FROM routes
    UNION ALL
    SELECT activity_id, user_id, route, start, n + 1
    FROM paths
    WHERE start + n <= len(route)
    QUALIFY count(DISTINCT user_id) OVER (PARTITION BY route[start:start + n]) >= 3
), frequent AS MATERIALIZED (
    SELECT route[start:start + n - 1] AS cells, count(DISTINCT user_id) AS n_users,
           count(DISTINCT activity_id) AS n_activities
    FROM paths
    WHERE n >= 3
    GROUP BY ALL
)
SELECT array_to_string(cells, ';') AS path, len(cells)::INT AS n_cells, n_users, n_activities
FROM frequent
WHERE cells NOT IN (SELECT cells[2:] FROM frequent UNION SELECT cells[:-2] FROM frequent)
