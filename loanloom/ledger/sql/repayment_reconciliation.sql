WITH agreed AS (
    FROM instalments QUALIFY id = min(id) OVER (PARTITION BY loan_id, installment_number)
)
SELECT *, payments_total = ledger_total AND ledger_total = schedule_total AS in_agreement
FROM (
    SELECT l.id AS loan_id,
           (SELECT coalesce(sum(amount), 0) FROM posted p WHERE p.loan_id = l.id) AS payments_total,
           (SELECT coalesce(-sum(amount), 0) FROM ledger e
            WHERE e.loan_id = l.id AND amount < 0 AND transaction_type = 'loan_repayment')
               AS ledger_total,
           (SELECT coalesce(sum(paid_amount), 0) FROM agreed a WHERE a.loan_id = l.id)
               AS schedule_total
    FROM loans l
)
