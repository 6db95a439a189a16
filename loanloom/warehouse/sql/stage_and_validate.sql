SELECT entity, id AS record_id, error_code IS NULL AS is_valid, error_code,
       entity || ' validation failed: ' || error_code AS error_message
FROM (
    SELECT 'User' AS entity, id,
           CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'NULL_EMAIL'
                WHEN coalesce(role, '') NOT IN ('borrower', 'lender', 'admin') THEN 'INVALID_ROLE'
                WHEN credit_score NOT BETWEEN 300 AND 850 THEN 'INVALID_CREDIT_SCORE'
           END AS error_code
    FROM users
    UNION ALL
    SELECT 'Loan', id,
           CASE WHEN borrower_id IS NULL THEN 'NULL_BORROWER'
                WHEN borrower_id NOT IN (SELECT id FROM app_user) THEN 'INVALID_BORROWER_FK'
                WHEN coalesce(principal_amount, 0) <= 0 THEN 'INVALID_PRINCIPAL'
                WHEN coalesce(interest_rate, -1) NOT BETWEEN 0 AND 100 THEN 'INVALID_RATE'
                WHEN coalesce(term_months, 0) <= 0 THEN 'INVALID_TERM'
                WHEN id NOT IN (SELECT id FROM valid_loans) THEN 'INVALID_STATUS'
           END
    FROM loans
)
