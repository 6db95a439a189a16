WITH agreed AS (
    FROM instalments QUALIFY id = min(id) OVER (PARTITION BY loan_id, installment_number)
), arrears AS (
    SELECT loan_id, sum(total_amount - coalesce(paid_amount, 0)) AS unpaid, min(due_date) AS since
    FROM agreed
    WHERE status IN ('pending', 'partial', 'overdue') AND due_date < '2026-02-15'
      AND total_amount > coalesce(paid_amount, 0)
    GROUP BY loan_id
)
SELECT id AS loan_id, borrower_id, outstanding_balance, coalesce(unpaid, 0) AS overdue_amount,
       coalesce(DATE '2026-02-15' - since, 0)::INT AS days_past_due,
       CASE WHEN outstanding_balance <= 0 THEN 'paid_off'
            WHEN days_past_due >= 120 THEN 'defaulted' ELSE 'active' END AS new_status
FROM loans LEFT JOIN arrears ON arrears.loan_id = id
WHERE status = 'active'
