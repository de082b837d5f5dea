-- uses: contacts
WITH moments AS (
    SELECT user_a, user_b, contact_time, count(*) AS n, min(distance_m) AS nearest_m,
           contact_time - lag(contact_time) OVER (PARTITION BY user_a, user_b ORDER BY contact_time)
               AS pause
    FROM contacts GROUP BY user_a, user_b, contact_time
), numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 360 SECOND)
                  OVER (PARTITION BY user_a, user_b ORDER BY contact_time) AS episode
    FROM moments
)
SELECT user_a, user_b, min(contact_time) AS started_at, max(contact_time) AS ended_at,
       sum(n)::BIGINT AS n_contacts, min(nearest_m) AS nearest_m
FROM numbered
GROUP BY user_a, user_b, episode
