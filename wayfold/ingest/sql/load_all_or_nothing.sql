-- uses: track_file_audit
SELECT arrived_at::DATE AS arrival_date, count(*) AS n_files,
       bool_and(status <> 'malformed') AS committed,
       CASE WHEN committed THEN count(*) FILTER (status = 'loadable') ELSE 0 END AS n_activities,
       coalesce(CASE WHEN committed THEN sum(n_data_lines) FILTER (status = 'loadable') END,
                0)::BIGINT AS n_points
FROM track_file_audit JOIN track_files USING (user_id, file_name)
GROUP BY arrival_date
