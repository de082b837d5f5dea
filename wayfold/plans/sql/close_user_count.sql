-- uses: contacts
SELECT count(*) AS user_count FROM (SELECT user_a FROM contacts UNION SELECT user_b FROM contacts)
