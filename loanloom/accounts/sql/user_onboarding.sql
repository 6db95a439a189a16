WITH signups AS (
    SELECT * REPLACE (lower(trim(email, ' ')) AS email, coalesce(role, 'borrower') AS role)
    FROM user_rows QUALIFY updated_at = min(updated_at) OVER (PARTITION BY id)
), checked AS (
    SELECT *, CASE WHEN email IS NULL OR NOT regexp_full_match(email, '(?s).+@..+\...+')
                       THEN 'invalid_email'
                   WHEN credit_score NOT BETWEEN 300 AND 850 THEN 'invalid_score'
                   WHEN role NOT IN ('borrower', 'lender', 'admin') THEN 'invalid_role' END AS fault
    FROM signups
)
SELECT id AS user_id, email, role,
       coalesce(fault, if(row_number() OVER (PARTITION BY email, fault ORDER BY updated_at, id) = 1,
                          'accepted', 'duplicate_email')) AS outcome,
       regexp_full_match(phone, '\+?[-0-9[:space:]()]+') AS phone_valid
FROM checked
