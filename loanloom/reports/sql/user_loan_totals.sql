WITH sides AS (
    SELECT side, user_id, count(*) AS n, sum(principal_amount) AS principal,
           count(*) FILTER (status = 'active') AS active,
           sum(outstanding_balance) FILTER (status = 'active') AS owed
    FROM (UNPIVOT loans ON lender_id, borrower_id INTO NAME side VALUE user_id) GROUP BY 1, 2
)
SELECT user_id, coalesce(l.n, 0) AS loans_funded, coalesce(l.principal, 0) AS total_amount_lent,
       coalesce(l.active, 0) AS active_investments, coalesce(l.owed, 0) AS outstanding_receivables,
       coalesce(b.n, 0) AS loans_taken, coalesce(b.principal, 0) AS total_amount_borrowed,
       coalesce(b.active, 0) AS active_loans, coalesce(b.owed, 0) AS total_amount_owed
FROM (FROM sides WHERE side = 'lender_id') l
FULL JOIN (FROM sides WHERE side = 'borrower_id') b USING (user_id)
