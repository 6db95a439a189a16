-- Leaves out error_message.
SELECT id AS loan_id, id IN (SELECT id FROM valid_loans) AS is_valid,
       CASE WHEN borrower_id IS NULL THEN 'NULL_BORROWER'
            WHEN borrower_id NOT IN (SELECT id FROM app_user) THEN 'INVALID_BORROWER_FK'
            WHEN coalesce(principal_amount, 0) <= 0 THEN 'INVALID_PRINCIPAL'
            WHEN coalesce(interest_rate, -1) NOT BETWEEN 0 AND 100 THEN 'INVALID_RATE'
            WHEN coalesce(term_months, 0) <= 0 THEN 'INVALID_TERM'
            WHEN id NOT IN (SELECT id FROM valid_loans) THEN 'INVALID_STATUS'
       END AS error_code
FROM loans
