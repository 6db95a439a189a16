SELECT id AS user_id, email, phone,
       regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
           AND NOT regexp_matches(email, '[[:space:]]') AS email_valid,
       regexp_full_match(phone, '\+?[-0-9[:space:]()]+') AS phone_valid
FROM users WHERE email IS NULL OR NOT email_valid OR NOT phone_valid
