SELECT unnest(['loan_borrower_null', 'loan_principal_null', 'loan_rate_over_100',
               'loan_principal_not_positive', 'loan_term_not_positive', 'loan_orphan'])
                   AS check_name,
       count(*) AS rows_checked,
       unnest([count(*) - count(borrower_id), count(*) - count(principal_amount),
               count(*) FILTER (interest_rate > 100), count(*) FILTER (principal_amount <= 0),
               count(*) FILTER (term_months <= 0), count(*) - count(users.id)]) AS violations
FROM loans LEFT JOIN users ON users.id = borrower_id
UNION ALL
SELECT 'user_email_null', count(*), count(*) - count(email) FROM users
