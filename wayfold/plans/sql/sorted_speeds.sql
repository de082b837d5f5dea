-- All segment speeds of each mode in order, whose quantiles the job estimates.
-- uses: point_segments
SELECT lower(transportation_mode) AS mode, list(speed_kmh ORDER BY speed_kmh) AS speeds
FROM point_segments JOIN activities ON id = activity_id
WHERE speed_kmh IS NOT NULL
GROUP BY mode
