SELECT loans.id AS loan_id, principal_amount, interest_rate, outstanding_balance, disbursed_at,
       maturity_date, b.full_name AS borrower_name, b.email AS borrower_email,
       (SELECT u.full_name FROM users u WHERE u.id = lender_id) AS lender_name
FROM loans JOIN users b ON b.id = borrower_id WHERE status = 'active'
