WITH RECURSIVE receipts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY created_at, pay_id) AS turn
    FROM posted WHERE amount > 0
), walk AS (
    SELECT id AS loan_id, 0::BIGINT AS turn, (interest_rate * 100)::INT AS rate,
           0::DECIMAL(25, 2) AS interest_portion, principal_amount::DECIMAL(25, 2) AS balance_after
    FROM loans WHERE principal_amount > 0 AND interest_rate BETWEEN 0 AND 100
    UNION ALL
    SELECT r.loan_id, r.turn, rate,
           round((greatest(balance_after, 0) * 100)::HUGEINT * rate // 12000 * 0.001, 2)
               AS interest,
           balance_after - greatest(amount - interest, 0)
    FROM walk JOIN receipts r ON r.loan_id = walk.loan_id AND r.turn = walk.turn + 1
)
SELECT pay_id, loan_id, amount, interest_portion,
       greatest(amount - interest_portion, 0) AS principal_portion, balance_after
FROM receipts JOIN walk USING (loan_id, turn)
