-- Leaves out probability_of_default, model_version and recommendation, which a model decides.
WITH debts AS (
    SELECT borrower_id, count(*) AS active_loans, sum(outstanding_balance) AS owed
    FROM loans WHERE status = 'active' GROUP BY borrower_id
)
SELECT a.id AS application_id, applicant_id,
       CASE WHEN credit_score >= 750 THEN 10 WHEN credit_score >= 650 THEN 20
            WHEN credit_score >= 550 THEN 30 ELSE 40 END
       + CASE WHEN active_loans IS NULL THEN 5 WHEN active_loans < 3 THEN 15 ELSE 30 END
       + CASE WHEN coalesce(owed, 0) = 0 THEN 5 WHEN owed / nullif(amount, 0) < 2 THEN 15
              ELSE 30 END AS score,
       risk_band AS grade,
       if(monthly_income > 0, round(
           ((existing_debt * 100)::HUGEINT * 10000 // (monthly_income * 100)::HUGEINT)
               ::DECIMAL(30, 0) * 0.0001, 3
       ), NULL) AS dti_ratio
FROM applications a LEFT JOIN users u ON u.id = applicant_id
LEFT JOIN debts ON borrower_id = applicant_id
