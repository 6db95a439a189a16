SELECT 20260215 AS date_key, (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM users WHERE role = 'borrower') AS active_borrowers,
       (SELECT count(*) FROM users WHERE role = 'lender') AS active_lenders,
       count(*) AS total_loans, count(*) FILTER (status = 'active') AS active_loans,
       coalesce(sum(principal_amount), 0) AS total_principal,
       coalesce(sum(outstanding_balance) FILTER (status = 'active'), 0) AS total_outstanding,
       total_principal - total_outstanding AS total_repaid,
       count(*) FILTER (status = 'defaulted') AS loans_defaulted,
       count(*) FILTER (status = 'paid_off') AS loans_paid_off,
       coalesce(round(loans_defaulted * 100000 // nullif(total_loans, 0) * 0.00001, 4), 0)
           AS default_rate,
       coalesce(round((sum(principal_amount) * 1000)::HUGEINT
                      // count(principal_amount) * 0.001, 2), 0) AS avg_loan_size,
       coalesce(round((sum(interest_rate) * 1000)::HUGEINT // count(interest_rate) * 0.001, 2), 0)
           AS avg_interest_rate,
       (SELECT coalesce(round(sum(credit_score) * 100 // count(credit_score) * 0.01, 1), 0)
        FROM users) AS weighted_avg_credit_score
FROM loans
