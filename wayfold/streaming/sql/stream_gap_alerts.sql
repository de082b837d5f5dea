-- uses: time_gaps
SELECT id AS activity_id, user_id, transportation_mode
FROM activities
WHERE id IN (SELECT activity_id FROM time_gaps)
