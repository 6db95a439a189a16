SELECT id AS schedule_id, loan_id, installment_number, due_date,
       total_amount - coalesce(paid_amount, 0) AS amount_due,
       (DATE '2026-02-15' - due_date)::INT AS days_overdue
FROM instalments WHERE status = 'pending' AND due_date <= '2026-02-15'
