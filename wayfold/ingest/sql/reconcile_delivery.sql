-- uses: loadable_files, load_trackpoints
WITH pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, user_id, file_name, id AS activity_id
    FROM loadable_files LEFT JOIN activities USING (user_id, start_date_time, end_date_time)
), delivered AS (
    SELECT pair, seq, (date_time, lat, lon, altitude) AS point
    FROM pairs JOIN load_trackpoints USING (user_id, file_name)
), kept AS (
    SELECT pair, seq, (date_time, lat, lon, altitude) AS point
    FROM pairs JOIN trackpoints USING (activity_id)
), compared AS (
    SELECT pair, seq,
           CASE WHEN kept.seq IS NULL THEN 'missing'
                WHEN delivered.seq IS NULL THEN 'extra'
                WHEN delivered.point IS DISTINCT FROM kept.point THEN 'changed'
                ELSE 'same' END AS finding
    FROM delivered FULL JOIN kept USING (pair, seq)
)
SELECT user_id, file_name, activity_id,
       CASE WHEN activity_id IS NULL THEN 'not_stored'
            WHEN bool_and(finding = 'same') THEN 'same'
            ELSE 'differs' END AS status,
       count(*) FILTER (finding = 'same') AS n_same,
       count(*) FILTER (finding = 'changed') AS n_changed,
       count(*) FILTER (finding = 'missing') AS n_missing,
       count(*) FILTER (finding = 'extra') AS n_extra,
       min(seq) FILTER (finding <> 'same') AS first_bad_seq
FROM compared JOIN pairs USING (pair)
GROUP BY user_id, file_name, activity_id
