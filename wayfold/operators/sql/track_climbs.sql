-- The summed rises of each track.
SELECT activity_id, sum(CASE WHEN step > 0 THEN step ELSE 0 END)::BIGINT AS altitude_gain
FROM (
    SELECT activity_id,
           altitude::BIGINT - lag(altitude) OVER (PARTITION BY activity_id ORDER BY seq) AS step
    FROM trackpoints
    WHERE altitude IS DISTINCT FROM -777
)
GROUP BY activity_id
