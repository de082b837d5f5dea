SELECT user_id FROM activities GROUP BY user_id HAVING bool_or(lower(transportation_mode) = 'bus')
