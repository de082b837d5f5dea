WITH layout(table_name, column_name, position, data_type) AS (
    VALUES ('track_users', 'id', 1, 'string'),
           ('track_users', 'has_labels', 2, 'boolean'),
           ('activities', 'id', 1, 'bigint'),
           ('activities', 'user_id', 2, 'string'),
           ('activities', 'transportation_mode', 3, 'string'),
           ('activities', 'start_date_time', 4, 'timestamp_ntz'),
           ('activities', 'end_date_time', 5, 'timestamp_ntz'),
           ('trackpoints', 'id', 1, 'bigint'),
           ('trackpoints', 'activity_id', 2, 'bigint'),
           ('trackpoints', 'seq', 3, 'int'),
           ('trackpoints', 'lat', 4, 'double'),
           ('trackpoints', 'lon', 5, 'double'),
           ('trackpoints', 'altitude', 6, 'int'),
           ('trackpoints', 'date_days', 7, 'double'),
           ('trackpoints', 'date_time', 8, 'timestamp_ntz')
), counts(table_name, n_rows, n_values) AS (
    SELECT 'track_users', count(*), [count(id), count(has_labels)] FROM track_users
    UNION ALL
    SELECT 'activities', count(*),
           [count(id), count(user_id), count(transportation_mode), count(start_date_time),
            count(end_date_time)]
    FROM activities
    UNION ALL
    SELECT 'trackpoints', count(*),
           [count(id), count(activity_id), count(seq), count(lat), count(lon), count(altitude),
            count(date_days), count(date_time)]
    FROM trackpoints
)
SELECT layout.*, n_rows, n_rows - n_values[position] AS n_nulls
FROM layout JOIN counts USING (table_name)
