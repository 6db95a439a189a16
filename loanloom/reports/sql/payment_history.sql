SELECT pay_id, loan_id, borrower_id, lender_id, row_number() OVER w AS payment_no, amount, p.status,
       p.created_at, sum(if(p.status = 'posted', amount, 0)) OVER w AS paid_to_date
FROM payments p JOIN loans ON id = loan_id
WINDOW w AS (PARTITION BY loan_id ORDER BY p.created_at, pay_id)
