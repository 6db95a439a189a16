WITH RECURSIVE orders AS MATERIALIZED (
    SELECT *, CASE WHEN amount <= 0 THEN 'invalid_amount'
                   WHEN from_account_id NOT IN (SELECT id FROM wallet_account)
                        OR to_account_id NOT IN (SELECT id FROM wallet_account)
                       THEN 'account_not_found' END AS fault,
           row_number() OVER (PARTITION BY from_account_id ORDER BY created_at, pay_id) AS turn
    FROM payments WHERE status = 'pending' AND loan_id IS NULL
), walk AS (
    SELECT id AS from_account_id, 1::BIGINT AS turn, coalesce(balance, 0) AS funds
    FROM wallet_account
    UNION ALL
    SELECT from_account_id, turn + 1, funds - if(fault IS NULL AND amount <= funds, amount, 0)
    FROM walk JOIN orders USING (from_account_id, turn)
), lines AS (
    SELECT *, coalesce(fault, if(amount > funds, 'insufficient_balance', NULL)) AS reason,
           unnest(if(reason IS NULL, ['DEBIT', 'CREDIT'], ['REJECTED'])) AS direction
    FROM orders LEFT JOIN walk USING (from_account_id, turn)
)
SELECT pay_id, direction, if(direction = 'CREDIT', to_account_id, from_account_id) AS account_id,
       amount, reason, if(reason = 'insufficient_balance', amount - funds, NULL) AS deficit
FROM lines
