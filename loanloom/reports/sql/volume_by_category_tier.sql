SELECT year(loan_day) || '-Q' || quarter(loan_day) AS quarter,
       coalesce(category, 'unknown') AS category, tier AS credit_tier, count(*) AS loan_count,
       sum(principal_amount) AS volume
FROM valid_loans JOIN (FROM users JOIN tiers USING (id, updated_at)) u ON u.id = borrower_id
LEFT JOIN products ON code = product_code
GROUP BY 1, 2, 3
