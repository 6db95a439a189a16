-- Leaves out transaction_key.
SELECT id AS loan_id, strftime(loan_day, '%Y%m%d')::INT AS date_key,
       if(borrower_id IN (SELECT id FROM valid_users), borrower_id, -1) AS user_id,
       coalesce(p.code, 'UNKNOWN') AS product_code, coalesce(c.code, 'UNKNOWN') AS currency_code,
       status, principal_amount,
       round((principal_amount * 100)::HUGEINT * (interest_rate * 100)::INT * term_months
             // 12000 * 0.001, 2) AS interest_amount,
       principal_amount + interest_amount AS total_amount
FROM valid_loans l
LEFT JOIN products p ON p.code = l.product_code
LEFT JOIN ref_entry c ON c.ref_type = 'currency' AND c.code = coalesce(l.currency_code, 'USD')
