SELECT l.id AS loan_id, side, user_id, principal_amount, interest_rate, outstanding_balance, status,
       (SELECT min(due_date) FROM instalments i
        WHERE i.loan_id = l.id AND i.status IN ('pending', 'partial', 'overdue'))
          AS next_payment_due
FROM (UNPIVOT loans ON borrower_id AS borrower, lender_id AS lender INTO NAME side VALUE user_id) l
