WITH flags AS (
    SELECT coalesce(role, 'unknown') AS role, is_active,
           bool_or(lower(granted) = 'admin') IS TRUE AS has_admin,
           bool_or(lower(granted) = 'lender') IS TRUE AS has_lender,
           bool_or(lower(granted) = 'borrower') IS TRUE AS has_borrower
    FROM users LEFT JOIN (SELECT id, unnest(granted_roles) AS granted FROM users) USING (id)
    GROUP BY id, users.role, is_active
)
SELECT role, has_admin, has_lender, has_borrower, count(*) AS user_count,
       count(*) FILTER (is_active) AS active_users,
       (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS role_total
FROM flags GROUP BY 1, 2, 3, 4
