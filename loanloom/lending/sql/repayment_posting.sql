WITH RECURSIVE orders AS MATERIALIZED (
    SELECT pay_id, loan_id, from_account_id, amount, p.created_at, outstanding_balance,
           CASE WHEN amount <= 0 THEN 'invalid_amount'
                WHEN l.status IS DISTINCT FROM 'active' THEN 'loan_not_active'
                WHEN w.id IS NULL THEN 'wallet_not_found' END AS fault,
           row_number() OVER (PARTITION BY from_account_id ORDER BY p.created_at, pay_id) AS turn
    FROM payments p LEFT JOIN loans l ON l.id = loan_id
    LEFT JOIN wallet_account w ON w.id = from_account_id AND w.user_id = borrower_id
    WHERE p.status = 'pending' AND loan_id IS NOT NULL
), walk AS (
    SELECT id AS from_account_id, 0::BIGINT AS turn, false AS is_posted,
           coalesce(balance, 0) AS funds
    FROM wallet_account
    UNION ALL
    SELECT o.from_account_id, o.turn, fault IS NULL AND amount <= funds AS passes,
           funds - if(passes, amount, 0)
    FROM walk JOIN orders o ON o.from_account_id = walk.from_account_id AND o.turn = walk.turn + 1
), paid AS (
    SELECT pay_id, 'posted' AS outcome, funds AS wallet_balance_after,
           coalesce(outstanding_balance, 0)
           - sum(amount) OVER (PARTITION BY loan_id ORDER BY created_at, pay_id)
               AS loan_balance_after,
           if(loan_balance_after > 0, 'active', 'paid_off') AS loan_status_after
    FROM orders JOIN walk USING (from_account_id, turn) WHERE is_posted
)
SELECT pay_id, coalesce(fault, outcome, 'insufficient_funds') AS outcome,
       wallet_balance_after, loan_balance_after, loan_status_after
FROM orders LEFT JOIN paid USING (pay_id)
