-- uses: contacts
SELECT point_a, point_b, user_a, user_b, seconds_apart, distance_m FROM contacts
