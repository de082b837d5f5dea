-- uses: contacts
WITH RECURSIVE links AS (
    SELECT user_a AS user_id, user_b AS other FROM contacts
    UNION SELECT user_b, user_a FROM contacts
), reachable AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.user_id = r.user_id) AS n_met
FROM reachable r
GROUP BY user_id
