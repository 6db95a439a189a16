SELECT count(*) AS total_loans, coalesce(sum(principal_amount), 0) AS total_principal,
       count(*) FILTER (status = 'active') AS active_loans,
       count(*) FILTER (status = 'defaulted') AS defaulted_loans,
       coalesce(avg(interest_rate), 0) AS avg_interest_rate,
       count(DISTINCT borrower_id) AS total_borrowers
FROM loans
