-- The data lines of all track files, with the reason if they are malformed.
WITH split AS (
    SELECT user_id, file_name, line_no, trim(line, E' \t\r') AS text, string_split(text, ',') AS f,
           CASE WHEN regexp_full_match(f[6], '[1-9]\d{3}-\d\d-\d\d')
                 AND regexp_full_match(f[7], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(f[6] || ' ' || f[7] AS TIMESTAMP) END AS date_time
    FROM track_lines
    WHERE line_no > 6
)
SELECT *,
       CASE WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[5] = '' OR NOT list_bool_and(
                [regexp_full_match(x, '(-?\d{1,9}(\.\d+)?)?') FOR x IN [f[1], f[2], f[4], f[5]]]
            ) THEN 'bad_number'
            WHEN date_time IS NULL THEN 'bad_time' END AS reason
FROM split
WHERE text <> ''
