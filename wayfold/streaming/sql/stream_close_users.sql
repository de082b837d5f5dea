-- uses: contacts
SELECT user_a, user_b, count(*) AS n_contacts, min(contact_time) AS first_contact,
       max(contact_time) AS last_contact
FROM contacts
GROUP BY user_a, user_b
