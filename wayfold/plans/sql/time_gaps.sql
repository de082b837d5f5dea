-- uses: segments
SELECT activity_id, seq, user_id, from_time AS gap_start, to_time AS gap_end, elapsed_s AS gap_s
FROM segments JOIN activities ON id = activity_id
WHERE elapsed_s >= 360
