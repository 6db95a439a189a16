WITH checked AS (
    SELECT a.id AS application_id, amount, term_months,
           CASE WHEN u.id IS NULL THEN 'unknown_applicant' WHEN amount <= 0 THEN 'invalid_amount'
                WHEN term_months NOT BETWEEN 1 AND 360 THEN 'invalid_term'
                WHEN length(currency_code) > 3 THEN 'invalid_currency' ELSE 'priced' END AS outcome,
           CASE WHEN outcome != 'priced' THEN NULL WHEN credit_score >= 750 THEN 5
                WHEN credit_score >= 650 THEN 8 WHEN credit_score >= 550 THEN 12 ELSE 15 END AS rate
    FROM open_applications a LEFT JOIN users u ON u.id = applicant_id
)
SELECT application_id, outcome, rate::DECIMAL(5, 2) AS interest_rate,
       amount * (rate / 1200) / (1 - pow(1 + rate / 1200, -term_months)) AS monthly_payment
FROM checked
