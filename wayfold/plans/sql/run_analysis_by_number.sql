-- uses: table_counts, points_per_user_stats, most_active_users, bus_users, mode_variety
-- uses: duplicate_activities, multi_day_user_count, multi_day_durations, adjacent_close_user_count
-- uses: altitude_gain_top_users, longest_day_by_mode, invalid_activities_per_user, favorite_mode
SELECT 'table_counts' AS result_name, 1 AS analysis_no, count(*) AS n_rows FROM table_counts
UNION ALL SELECT 'points_per_user_stats', 2, count(*) FROM points_per_user_stats
UNION ALL SELECT 'most_active_users', 3, count(*) FROM most_active_users
UNION ALL SELECT 'bus_users', 4, count(*) FROM bus_users
UNION ALL SELECT 'mode_variety', 5, count(*) FROM mode_variety
UNION ALL SELECT 'duplicate_activities', 6, count(*) FROM duplicate_activities
UNION ALL SELECT 'multi_day_user_count', 7, count(*) FROM multi_day_user_count
UNION ALL SELECT 'multi_day_durations', 7, count(*) FROM multi_day_durations
UNION ALL SELECT 'adjacent_close_user_count', 8, count(*) FROM adjacent_close_user_count
UNION ALL SELECT 'altitude_gain_top_users', 9, count(*) FROM altitude_gain_top_users
UNION ALL SELECT 'longest_day_by_mode', 10, count(*) FROM longest_day_by_mode
UNION ALL SELECT 'invalid_activities_per_user', 11, count(*) FROM invalid_activities_per_user
UNION ALL SELECT 'favorite_mode', 12, count(*) FROM favorite_mode
