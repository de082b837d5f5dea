-- uses: contacts
WITH RECURSIVE links AS (
    SELECT user_a AS giver, user_b AS taker, contact_time FROM contacts
    UNION SELECT user_b, user_a, contact_time FROM contacts
), source AS (
    SELECT user_id FROM activities WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
), reached AS (
    SELECT user_id, TIMESTAMP '-infinity' AS since FROM source
    UNION
    SELECT taker, contact_time FROM reached JOIN links ON giver = user_id AND contact_time >= since
)
SELECT user_id, nullif(min(since), TIMESTAMP '-infinity') AS reached_at
FROM reached GROUP BY user_id
