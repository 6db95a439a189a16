WITH sides AS (
    SELECT side, party, count(*) AS n, sum(principal_amount) AS principal,
           count(*) FILTER (status = 'active') AS active,
           sum(outstanding_balance) FILTER (status = 'active') AS owed
    FROM (UNPIVOT loans ON lender_id, borrower_id INTO NAME side VALUE party) GROUP BY 1, 2
)
SELECT u.id AS user_id, w.id AS wallet_id, role, balance AS wallet_balance,
       coalesce(l.n, 0) AS loans_funded, coalesce(l.principal, 0) AS total_amount_lent,
       coalesce(l.active, 0) AS active_investments, coalesce(l.owed, 0) AS outstanding_receivables,
       coalesce(b.n, 0) AS loans_taken, coalesce(b.principal, 0) AS total_amount_borrowed,
       coalesce(b.active, 0) AS active_loans, coalesce(b.owed, 0) AS total_amount_owed,
       if(role = 'lender', round((outstanding_receivables * 10000000)::HUGEINT
                                 // nullif(total_amount_lent * 100, 0)::HUGEINT * 0.001, 2), NULL)
           AS portfolio_at_risk_pct,
       if(role = 'borrower', round((total_amount_owed * 10000000)::HUGEINT
                                   // nullif(balance * 100, 0)::HUGEINT * 0.001, 2), NULL)
           AS debt_to_wallet_ratio
FROM users u LEFT JOIN wallet_account w ON w.user_id = u.id
LEFT JOIN sides l ON l.side = 'lender_id' AND l.party = u.id
LEFT JOIN sides b ON b.side = 'borrower_id' AND b.party = u.id
