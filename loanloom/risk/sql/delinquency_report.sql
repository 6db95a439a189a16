SELECT l.id AS loan_id, borrower_id, coalesce(full_name, 'Unknown') AS borrower_name,
       principal_amount AS loan_amount, next_payment_due,
       (DATE '2026-02-15' - next_payment_due)::INT AS days_past_due,
       CASE WHEN days_past_due < 30 THEN 'low' WHEN days_past_due < 90 THEN 'medium'
            ELSE 'high' END AS risk_level,
       (SELECT max(p.created_at) FROM posted p WHERE p.loan_id = l.id) AS last_payment_date
FROM loans l JOIN (
    SELECT loan_id, min(due_date) AS next_payment_due FROM instalments
    WHERE status IN ('pending', 'partial') AND due_date < '2026-02-15' GROUP BY 1
) missed ON missed.loan_id = l.id
LEFT JOIN users u ON u.id = borrower_id
WHERE l.status = 'active'
