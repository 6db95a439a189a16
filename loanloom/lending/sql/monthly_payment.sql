SELECT id AS loan_id, principal_amount, interest_rate, term_months,
       CASE WHEN term_months <= 6 THEN 'short' WHEN term_months <= 24 THEN 'medium'
            ELSE 'long' END AS term_category,
       if(interest_rate = 0, principal_amount / term_months,
          principal_amount * (interest_rate / 1200)
          / (1 - pow(1 + interest_rate / 1200, -term_months))) AS monthly_payment,
       round((principal_amount * 100)::HUGEINT * (interest_rate * 100)::INT * term_months
             // 12000 * 0.001, 2) AS simple_interest
FROM loans
WHERE status = 'active' AND principal_amount > 0 AND interest_rate BETWEEN 0 AND 100
  AND term_months BETWEEN 1 AND 360 AND disbursed_at IS NOT NULL
