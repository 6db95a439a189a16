SELECT loans.id AS loan_id, borrower_id, lender_id, status, outstanding_balance
FROM loans LEFT JOIN users ON users.id = borrower_id WHERE users.id IS NULL
