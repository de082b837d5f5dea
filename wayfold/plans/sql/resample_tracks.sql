-- uses: segments
WITH seconds AS (
    SELECT *, unnest(range(elapsed_s)) AS offset_s,
           to_lon - from_lon - CASE WHEN abs(to_lon - from_lon) > 180
                                    THEN 360 * sign(to_lon - from_lon) ELSE 0 END AS east
    FROM segments
    WHERE distance_km IS NOT NULL AND elapsed_s BETWEEN 1 AND 359
), samples AS (
    SELECT activity_id, seq, from_time + to_seconds(offset_s) AS sample_time,
           from_lat + (to_lat - from_lat) * (offset_s / elapsed_s) AS lat,
           from_lon + east * (offset_s / elapsed_s) AS lon
    FROM seconds
)
SELECT activity_id, seq, sample_time, lat,
       CASE WHEN abs(lon) > 180 THEN lon - 360 * sign(lon) ELSE lon END AS lon
FROM samples
WHERE second(sample_time) IN (0, 30)
