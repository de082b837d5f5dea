-- The edges of the trip network: each track that ends in another cell than it starts in.
-- uses: track_ends
SELECT origin_y, origin_x, dest_y, dest_x,
       date_diff('second', start_date_time, end_date_time) AS duration_s
FROM track_ends LEFT JOIN activities ON id = activity_id
WHERE (origin_y, origin_x) <> (dest_y, dest_x)
