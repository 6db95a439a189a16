WITH standing AS (
    SELECT a.id AS application_id, amount, credit_score,
           (SELECT count(*) FROM loans l WHERE borrower_id = applicant_id AND l.status = 'active')
               AS active_loans,
           (SELECT coalesce(sum(outstanding_balance), 0) FROM loans l
            WHERE borrower_id = applicant_id AND l.status = 'active') AS total_borrowed,
           (SELECT count(*) FROM loans l JOIN instalments i ON loan_id = l.id
            WHERE borrower_id = applicant_id AND i.status = 'paid') AS paid_installments
    FROM applications a LEFT JOIN users u ON u.id = applicant_id
)
SELECT application_id, active_loans, total_borrowed, paid_installments,
       CASE WHEN credit_score >= 750 THEN 10 WHEN credit_score >= 650 THEN 20
            WHEN credit_score >= 550 THEN 30 ELSE 40 END
       + CASE WHEN active_loans = 0 THEN 5 WHEN active_loans < 3 THEN 15 ELSE 30 END
       + CASE WHEN total_borrowed = 0 THEN 5 WHEN total_borrowed / nullif(amount, 0) < 2 THEN 15
              ELSE 30 END AS risk_score,
       CASE WHEN risk_score > 60 THEN 'High Risk' WHEN risk_score > 30 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category
FROM standing
