SELECT l.id AS loan_id, borrower_id, email AS borrower_email, principal_amount, interest_rate,
       term_months, l.created_at
FROM loans l JOIN users u ON u.id = borrower_id WHERE status = 'active'
ORDER BY l.created_at DESC NULLS LAST, l.id DESC LIMIT 10
