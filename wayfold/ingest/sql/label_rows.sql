-- The label lines of all users, with the reason if they are malformed.
WITH split AS (
    SELECT user_id, line_no, trim(line, E' \t\r') AS text, string_split(text, E'\t') AS f
    FROM label_lines
    WHERE line_no > 1
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(x, '[1-9]\d{3}[/-]\d\d[/-]\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_cast(replace(x, '/', '-') AS TIMESTAMP) END
        FOR x IN f[1:2]
    ] AS times
    FROM split
)
SELECT user_id, line_no, text, times[1] AS start_date_time, times[2] AS end_date_time,
       f[3] AS transportation_mode,
       CASE WHEN len(f) <> 3 THEN 'field_count'
            WHEN times[1] IS NULL OR times[2] IS NULL THEN 'bad_time'
            WHEN length(f[3]) > 255 THEN 'too_long' END AS reason
FROM timed
WHERE text <> ''
