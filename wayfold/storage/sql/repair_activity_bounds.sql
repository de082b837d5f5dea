SELECT activity_id, start_date_time AS old_start, end_date_time AS old_end,
       first(date_time ORDER BY seq) AS new_start, last(date_time ORDER BY seq) AS new_end
FROM trackpoints p JOIN activities a ON a.id = p.activity_id
GROUP BY activity_id, old_start, old_end
HAVING (old_start, old_end) <> (new_start, new_end)
