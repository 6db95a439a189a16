SELECT id AS loan_id, borrower_id,
       row_number() OVER (w ORDER BY created_at NULLS FIRST, id) AS loan_no,
       count(*) OVER w AS active_loans, outstanding_balance
FROM loans WHERE status = 'active' AND borrower_id IS NOT NULL
WINDOW w AS (PARTITION BY borrower_id) QUALIFY loan_no > 3
