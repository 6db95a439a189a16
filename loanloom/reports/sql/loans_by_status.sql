SELECT CASE status WHEN 'pending' THEN 'Pending Review' WHEN 'paid_off' THEN 'Paid Off'
                   ELSE upper(status[1]) || status[2:] END AS status_name,
       count(*) AS loan_count, sum(principal_amount) AS total_principal,
       round((sum(interest_rate) * 1000)::HUGEINT // count(*) * 0.001, 2) AS avg_rate
FROM valid_loans GROUP BY 1
