WITH RECURSIVE orders AS MATERIALIZED (
    SELECT pay_id, loan_id, from_account_id, amount, p.created_at,
           row_number() OVER (PARTITION BY from_account_id ORDER BY p.created_at, pay_id) AS turn
    FROM payments p JOIN loans l ON l.id = loan_id
    JOIN wallet_account w ON w.id = from_account_id AND w.user_id = borrower_id
    WHERE p.status = 'pending' AND amount > 0 AND l.status = 'active'
), walk AS (
    SELECT id AS from_account_id, 0::BIGINT AS turn, false AS is_posted,
           coalesce(balance, 0) AS funds
    FROM wallet_account
    UNION ALL
    SELECT o.from_account_id, o.turn, amount <= funds AS passes, funds - if(passes, amount, 0)
    FROM walk JOIN orders o ON o.from_account_id = walk.from_account_id AND o.turn = walk.turn + 1
), paid AS (
    SELECT loan_id, created_at, amount,
           sum(amount) OVER (PARTITION BY loan_id ORDER BY created_at, pay_id) AS reach
    FROM orders JOIN walk USING (from_account_id, turn) WHERE is_posted
), agreed AS (
    SELECT *, total_amount - coalesce(paid_amount, 0) AS owed FROM instalments
    QUALIFY id = min(id) OVER (PARTITION BY loan_id, installment_number)
), owing AS (
    SELECT *, sum(owed) OVER (PARTITION BY loan_id ORDER BY due_date, installment_number) AS reach
    FROM agreed WHERE status IN ('pending', 'partial', 'overdue') AND owed > 0
)
SELECT id AS schedule_id, o.loan_id,
       least(owed, coalesce(max(p.reach) - (o.reach - owed), 0)) AS applied,
       owed - applied AS amount_due,
       CASE WHEN amount_due = 0 THEN 'paid' WHEN applied > 0 THEN 'partial' ELSE o.status END
           AS status,
       coalesce(max(p.created_at), o.paid_at) AS paid_at
FROM owing o
LEFT JOIN paid p
    ON p.loan_id = o.loan_id AND p.reach > o.reach - owed AND p.reach - amount < o.reach
GROUP BY id, o.loan_id, owed, o.reach, o.status, o.paid_at
