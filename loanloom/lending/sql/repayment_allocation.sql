WITH receipts AS (
    SELECT pay_id, loan_id,
           sum(amount) OVER (PARTITION BY loan_id ORDER BY created_at, pay_id) AS paid_to,
           paid_to - amount AS paid_from
    FROM posted WHERE amount > 0
), agreed AS (
    SELECT *, greatest(interest_amount, 0) AS interest, greatest(principal_amount, 0) AS principal
    FROM instalments QUALIFY id = min(id) OVER (PARTITION BY loan_id, installment_number)
), dues AS (
    SELECT id, loan_id, sum(interest + principal) OVER w AS due_to,
           due_to - principal AS principal_from, principal_from - interest AS due_from
    FROM agreed WINDOW w AS (PARTITION BY loan_id ORDER BY due_date, installment_number)
)
SELECT pay_id, id AS schedule_id, loan_id,
       greatest(least(paid_to, principal_from) - greatest(paid_from, due_from), 0) AS to_interest,
       greatest(least(paid_to, due_to) - greatest(paid_from, principal_from), 0) AS to_principal
FROM receipts JOIN dues USING (loan_id) WHERE to_interest + to_principal > 0
