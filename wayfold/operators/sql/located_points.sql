-- The points whose coordinates are both in range.
SELECT * FROM trackpoints WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
