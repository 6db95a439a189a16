SELECT id AS user_id, coalesce(role, 'unknown') AS role,
       bool_or(lower(granted) = 'admin') IS TRUE AS has_admin,
       bool_or(lower(granted) = 'lender') IS TRUE AS has_lender,
       bool_or(lower(granted) = 'borrower') IS TRUE AS has_borrower, is_active
FROM users LEFT JOIN (SELECT id, unnest(granted_roles) AS granted FROM users) USING (id)
GROUP BY id, users.role, is_active
